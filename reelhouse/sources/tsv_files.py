r"""Tab-separated exchange of warehouse tables, with escapes in place of quotes.

Format: UTF-8, a header line in each file, LF line ends, no quoting.  Within a
value a tab is written ``\t``, a line feed ``\n`` and a backslash ``\\``; NULL
is ``\N`` and an empty text an empty field.  Everything else, quotes and
carriage returns included, stands as it is.  Loading binds the fields by
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.build import published_table, write_text
from reelhouse.plans.warehouse import ReportWarehouse
from reelhouse.schemas import BRIDGE_MOVIE_CAST, DIM_PEOPLE, TableSpec

NULL = r"\N"


def _written(name: str) -> Column:
    value = F.col(name).cast("string")
    for plain, escape in (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n")):
        value = F.replace(value, F.lit(plain), F.lit(escape))
    return F.coalesce(value, F.lit(NULL))


def _read(field: Column) -> Column:
    """A field's value.  Between escaped backslashes, every other escape is plain to see."""
    parts = F.split(field, r"\\\\", -1)
    plain = F.transform(parts, lambda x: F.replace(F.replace(x, F.lit(r"\t"), F.lit("\t")), F.lit(r"\n"), F.lit("\n")))
    return F.when(field != NULL, F.array_join(plain, "\\"))


def export_tsv(df: DataFrame, path: str) -> int:
    """Replace the folder at ``path`` with ``df`` as tab-separated text; returns the data lines written."""
    header = F.lit("\t".join(df.columns))
    # The first row of each task brings the header of its file along.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = F.concat_ws("\t", *map(_written, df.columns))
    rows = write_text(df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value")), path)
    if not rows:
        write_text(df.sparkSession.range(1, numPartitions=1).select(header.alias("value")), path)
    return rows


def load_tsv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Load exported text into ``spec``'s types; a field that cannot take its type fails the load.

    The header is told from data by its first field, which must not be text.
    """
    if spec.columns[0][1] == "string":
        raise ValueError(f"{spec.name} begins with a text column, which a header cannot be told from")
    lines = spark.read.option("lineSep", "\n").text(path).where(~F.col("value").startswith(spec.names[0] + "\t"))
    fields = lines.select(F.split("value", "\t", -1).alias("f"))
    return fields.select(*(_read(F.col("f")[i]).cast(kind).alias(name) for i, (name, kind) in enumerate(spec.columns)))


def people_cast_tsv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exchange people and cast as tab-separated text: each loaded cast entry with the loaded person's name."""
    wh = ReportWarehouse.from_folder(spark, input_dir)
    loaded = []
    for spec in (DIM_PEOPLE, BRIDGE_MOVIE_CAST):
        path = published_table(spark, input_dir, f"{spec.name}_tsv")
        export_tsv(wh.table(spec.name), path)
        loaded.append(load_tsv(spark, path, spec))
    people, cast = loaded
    return cast.join(people, "person_id").select("movie_id", "person_id", "person_name", "character_name", "cast_order")
