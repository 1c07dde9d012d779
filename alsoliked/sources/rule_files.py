"""Read recommendation eligibility rules from files."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.functions.fields import ASCII_WHITESPACE, parse_integer
from alsoliked.rules import Rules, require_compatible
from alsoliked.sources.lines import read_normalized_lines
from alsoliked.sources.ratings import quarantine_or_raise
from alsoliked.sources.store import TableStore

INVALID_RULES = "invalid_rules"

_COLUMNS = {
    "users": ("user_id",),
    "items": ("item_id",),
    "denied": ("user_id", "item_id"),
    "allowed": ("user_id", "item_id"),
}


@dataclass(frozen=True)
class RuleFiles:
    """Paths to the ``Rules`` lists, which have one id or one ``user,item`` pair per line."""

    users: str | None = None
    items: str | None = None
    denied: str | None = None
    allowed: str | None = None

    def __post_init__(self) -> None:
        require_compatible(self.users, self.items, self.allowed)

    def read(self, spark: SparkSession, quarantine: TableStore | None = None) -> Rules:
        """Load the rule lists, skipping blank lines. Invalid lines raise unless quarantined."""
        rule_lists, invalid_dfs = {}, []
        for name, columns in _COLUMNS.items():
            if (path := getattr(self, name)) is not None:
                rule_lists[name], invalid_df = read_id_list(spark, path, *columns)
                invalid_dfs.append(invalid_df.withColumn("list_name", F.lit(name)))
        if invalid_dfs:
            quarantine_or_raise(
                reduce(DataFrame.unionByName, invalid_dfs), quarantine, INVALID_RULES
            )
        return Rules(**rule_lists)


def read_id_list(
    spark: SparkSession, path: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read lines of comma-separated integer ids and return the valid entries and invalid lines."""
    padding = F.lit(ASCII_WHITESPACE)
    id_exprs = {
        column: parse_integer(F.btrim(F.get(F.split("line", ","), position), padding))
        for position, column in enumerate(columns)
    }
    parsed = (
        read_normalized_lines(spark, path)
        .where(F.btrim("line", padding) != "")
        .withColumns(id_exprs)
    )
    is_valid = reduce(
        lambda a, b: a & b, (F.col(column).isNotNull() for column in columns)
    )
    invalid_df = parsed.where(~is_valid).select(
        "file_name", "line", F.lit("bad_id").alias("reason")
    )
    return parsed.where(is_valid).select(*columns), invalid_df
