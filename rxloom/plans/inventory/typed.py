"""Parse and validate raw stock reports, whose columns are all strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.functions.parsing import parse_date, parse_quantity
from rxloom.functions.text import clean, is_missing
from rxloom.sources.tables import read_table

QUANTITY_COLUMNS = ("qty_sold", "qty_on_hand", "qty_received")


def parse_inventory_rows(site_inventory: DataFrame) -> DataFrame:
    """Normalize the site and parse the date and exact quantities. Malformed values become null."""
    return site_inventory.withColumns({"site": clean("site"), **_parse_fields()})


def get_valid_rows(site_inventory: DataFrame) -> DataFrame:
    """Return parsed rows with a non-null site and date, defaulting unparseable quantities to 0."""
    valid_df = parse_inventory_rows(site_inventory).filter(not_null("site", "inv_date"))
    return valid_df.withColumns({name: F.zeroifnull(name) for name in QUANTITY_COLUMNS})


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``site_inventory`` from ``data_dir`` and apply :func:`get_valid_rows`."""
    return get_valid_rows(read_table(spark, data_dir, "site_inventory"))


def with_validation_errors(site_inventory: DataFrame) -> DataFrame:
    """Add ``faults`` to the raw rows: comma-separated invalid field names, or '' if none."""
    is_invalid_by_field = {"site": is_missing("site")}
    is_invalid_by_field |= {
        name: F.isnull(value) for name, value in _parse_fields().items()
    }
    errors = F.concat_ws(
        ",",
        *(F.when(is_invalid, name) for name, is_invalid in is_invalid_by_field.items())
    )
    return site_inventory.withColumn("faults", errors)


def _parse_fields() -> dict[str, Column]:
    quantities = {name: parse_quantity(name) for name in QUANTITY_COLUMNS}
    return {"inv_date": parse_date("inv_date"), **quantities}
