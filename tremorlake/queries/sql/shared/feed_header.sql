SELECT ['time', 'latitude', 'longitude', 'depth', 'mag', 'magType', 'nst', 'gap', 'dmin', 'rms', 'net', 'id',
        'updated', 'place', 'type', 'horizontalError', 'depthError', 'magError', 'magNst', 'status',
        'locationSource', 'magSource'] AS names
