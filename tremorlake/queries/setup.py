"""Temporary warehouse setup for queries."""

from __future__ import annotations

from tremorlake.schemas import Table
from tremorlake.sources.dataset import Dataset
from tremorlake.sources.scratch import create_scratch_folder
from tremorlake.sources.warehouse import Warehouse


def create_warehouse(dataset: Dataset, *seed_tables: Table) -> Warehouse:
    """Create a temporary warehouse containing only copies of ``seed_tables`` from the input dataset."""
    warehouse = Warehouse(
        dataset.spark, create_scratch_folder(dataset.spark, "warehouse")
    )
    warehouse.import_tables({table: dataset.read(table) for table in seed_tables})
    return warehouse
