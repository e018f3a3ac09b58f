"""CSV exchange of warehouse tables for downstream loaders and BI tools.

Export format: UTF-8, a header with the column names, every field in
double quotes with inner quotes doubled, LF line ends, NULL as an empty
quoted field, dates as ``yyyy-MM-dd``, decimals in plain notation with
the column's scale and integers without a fraction.  Loading reads the
fields by position (the header is skipped, not trusted) and casts them to
the declared types; a field that cannot take its type fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import TableSpec


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    # Casting decimals and integers to string gives plain notation with
    # the column's scale and no fraction for integers.
    return c.cast("string")


def export_csv(df: DataFrame, path: str) -> int:
    """Replace the CSV folder at ``path`` with ``df``; returns the data lines written."""
    text = df.select(*[_as_text(f).alias(f.name) for f in df.schema.fields])
    obs = Observation()
    (
        text.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get["rows"])


def load_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Load an exported CSV folder into ``spec``'s types, binding columns by position.

    An empty field becomes NULL.  Casting runs under ANSI rules, so a field
    that cannot take its column type raises instead of turning into NULL.
    """
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(spec.columns))])
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(positional)
        .csv(path)
    )
    typed = []
    for i, (name, ddl) in enumerate(spec.columns):
        text = F.nullif(F.col(f"_c{i}"), F.lit(""))
        typed.append(text.alias(name) if ddl == "string" else text.cast(ddl).alias(name))
    return raw.select(*typed)


def rows_differing(left: DataFrame, right: DataFrame) -> int:
    """Rows without an equal partner in the other frame, counted with multiplicity.

    Empty strings and NULLs compare equal.
    """

    def normal(df: DataFrame) -> DataFrame:
        return df.select(
            *[
                F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                for f in df.schema.fields
            ]
        )

    a, b = normal(left), normal(right)
    return a.exceptAll(b).count() + b.exceptAll(a).count()
