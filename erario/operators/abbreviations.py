"""Dictionary encoding of frequent strings to reduce shuffle size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    substr,
)

from erario.sources.scratch import materialize

MAX_ABBREVIATIONS = 65_536
_MAX_VALUE_BYTES = 200
# Codes start at three base-36 digits because rows of equal length compress better.
_FIRST_CODE = 36**2
# Marks an unencoded value. No code starts with this prefix.
_LITERAL_PREFIX = " "


@dataclass(frozen=True)
class Abbreviations:
    """Dictionary encoder for the most frequent values of ``column``.

    The dictionary is bounded in size, so it is broadcast. All other values stay inline. Encoded
    values are equal if and only if the original values are equal.
    """

    column: str
    codes: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, column: str, max_codes: int = MAX_ABBREVIATIONS
    ) -> "Abbreviations":
        """Build a dictionary from the ``max_codes`` most frequent values of ``column``."""
        frequent = (
            df.filter(octet_length(column) <= _MAX_VALUE_BYTES)
            .groupBy(col(column).alias("_text"))
            .count()
            .orderBy(desc("count"), "_text")
            .limit(max_codes)
        )
        code = conv(
            (monotonically_increasing_id() + _FIRST_CODE).cast("string"), 10, 36
        )
        return cls(column, materialize(frequent.select("_text", code.alias("_code"))))

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace frequent values with their codes and prefix the rest as literals."""
        value = col(self.column)
        encoded = coalesce("_code", concat(lit(_LITERAL_PREFIX), value))
        joined = df.join(broadcast(self.codes), value == col("_text"), "left")
        return joined.withColumn(self.column, encoded).drop("_text", "_code")

    def spell_out(self, df: DataFrame) -> DataFrame:
        """Decode values encoded by ``shorten``."""
        encoded = col(self.column)
        decoded = coalesce("_text", substr(encoded, lit(len(_LITERAL_PREFIX) + 1)))
        joined = df.join(broadcast(self.codes), encoded == col("_code"), "left")
        return joined.withColumn(self.column, decoded).drop("_text", "_code")
