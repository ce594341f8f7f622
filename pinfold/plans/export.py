"""The CSV export job."""

from pinfold.sources.csv_lists import write_lists
from pinfold.sources.tables import Warehouse


def export_lists(warehouse: Warehouse, output_folder: str) -> str:
    """Write ``valid_places`` as one CSV output per list, and return the output location.

    Replaces any previous export to ``output_folder``; other files in the folder are preserved.
    """
    return write_lists(warehouse.valid.read(), output_folder)
