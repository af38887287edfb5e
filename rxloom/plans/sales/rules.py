"""The business codes of the sales load, and their ids in the lookup lists."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions
from rxloom.functions.text import cleaned, last_name_part, zero_pad
from rxloom.sources.tables import get_code_list

# The feeds that the load looks up. The master registry knows them by their full table name, the
# import registry by its last part.
REQUIRED_FEEDS = (
    ("master_feed", "dbo.pack_feed"),
    ("master_feed", "dbo.indication_feed"),
    ("master_feed", "dbo.weekly_feed"),
    ("import_feed", "pack_feed"),
    ("import_feed", "indication_feed"),
    ("import_feed", "weekly_feed"),
    ("import_feed", "oc_feed"),
    ("import_feed", "admin_feed"),
)


@dataclass(frozen=True)
class SalesRules:
    """The codes that decide what is loaded and how it is labelled. Patterns are for LIKE."""

    # Other brands reach the fact through the staged sales.
    pack_brands: tuple[str, ...] = ("MARNOVEX",)
    indication_brands: tuple[str, ...] = ("QUILLARA", "OSTRELIMAB")
    # The channel of the outlet feeds. Its name also marks their outlet rosters in the registry.
    outlet_channel: str = "DDD"
    outlet_channel_id: int = 3
    # Whether an outlet with several parents is credited to one of them only, and not to each.
    one_parent: bool = False
    # The one product of the administrations feed that belongs to market EC and not to MM.
    admin_ec_product_id: int = 6300
    # A product whose sales in the weekly feed are always excluded.
    excluded_product_id: int = 1840
    # How far a split by indication can be trusted, by its method. The first fit wins.
    confidence_patterns: tuple[tuple[str, str], ...] = (
        ("%RX%MATCH%OUTLET%", "High"),
        ("%MATCH%ORG%", "High"),
        ("%RX%MATCH%AFF%HCP%", "Medium"),
        ("%RX%MATCH%AFF%PARENT%", "Medium"),
        ("%GEOGRAPHIC%", "Low"),
    )
    # The feeds whose source ids could identify a patient, and the names that outside readers see.
    masked_feed_pattern: str = "%BIO_DISP_%"
    public_feed_names: tuple[tuple[int, str], ...] = (
        (209, "Import SP2 Dispense File"),
        (210, "Import SP2 Status File"),
        (314, "Import SP2 NonComm Dispense File"),
    )


class SalesLookups:
    """The lookup lists as the sales load reads them.

    Making one runs a single small aggregate for the feed ids and other lone values. As literals
    they reach the scans of the large tables.
    """

    def __init__(self, lookups: DataFrame, rules: SalesRules = SalesRules()):
        self.lookups = lookups
        self.rules = rules
        self._cleaned = _clean_lookups(lookups)
        is_channel = (F.col("list_name") == "channel") & (
            F.col("label") == rules.outlet_channel
        )
        feed_tests = (
            _is_feed(f"'{registry}'", f"'{table}'")
            for registry, table in REQUIRED_FEEDS
        )
        self._key_width, channels, *feed_ids = self._cleaned.agg(
            F.expr(
                "max(length(product_key)) FILTER (WHERE list_name = 'market_product')"
            ),
            F.collect_list(F.when(is_channel, F.struct("code_id"))),
            *(
                F.expr(f"min(code_id) FILTER (WHERE {is_feed})")
                for is_feed in feed_tests
            ),
        ).first()
        self._feed_ids = dict(zip(REQUIRED_FEEDS, feed_ids))
        self.outlet_channel_ids = [channel.code_id for channel in channels]

    def cleaned(self, name: str) -> DataFrame:
        """A list with its text upper-cased and right-trimmed."""
        return get_code_list(self._cleaned, name)

    def import_id(self, table: str) -> Column:
        """The ``feed_id`` that the sales of a feed carry; null if it isn't registered."""
        return F.lit(self._feed_ids["import_feed", table]).cast("bigint")

    def master_id(self, table: str) -> Column:
        """The ``feed_id`` of a feed's outlet identifiers; null if it isn't registered."""
        return F.lit(self._feed_ids["master_feed", f"dbo.{table}"]).cast("bigint")

    def padded(self, key: Column | str) -> Column:
        """A key filled with zeros to the length of the longest product key."""
        return zero_pad(key, self._key_width or 0)


def resolve_feeds(
    lookups: DataFrame, outlet_xref: DataFrame, *sales: DataFrame
) -> DataFrame:
    """For each wanted feed, its id, how many registry rows fit, and how many rows carry the id."""
    values = ", ".join(
        f"('{registry}', '{table}')" for registry, table in REQUIRED_FEEDS
    )
    wanted = lookups.sparkSession.sql(
        f"VALUES {values} AS wanted(registry, feed_table)"
    )
    feeds = (
        wanted.join(
            _clean_lookups(lookups), F.expr(_is_feed("registry", "feed_table")), "left"
        )
        .groupBy(*wanted.columns)
        .agg(*expressions("min(code_id) AS feed_id", "count(list_name) AS matches"))
    )
    uses = outlet_xref.selectExpr("'master_feed' AS registry", "feed_id")
    for table in sales:
        uses = uses.union(table.selectExpr("'import_feed'", "feed_id"))
    counted = feeds.join(uses.groupBy(*uses.columns).count(), uses.columns, "left")
    return counted.selectExpr(*feeds.columns, "coalesce(count, 0) AS row_count")


def _clean_lookups(lookups: DataFrame) -> DataFrame:
    lists = lookups.withColumns(
        cleaned("code", "label", "product_key", "brand", "market", "flag")
    )
    known_as = F.when(F.col("list_name") == "import_feed", last_name_part("code"))
    return lists.withColumn("known_as", known_as.otherwise(F.col("code")))


def _is_feed(registry: str, table: str) -> str:
    """SQL for whether a list row is the feed that these two SQL expressions name."""
    return f"list_name = {registry} AND known_as = upper({table})"
