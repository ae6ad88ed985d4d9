"""CSV exports: one quoted file per month and label.

Spark writes one folder per source_month (partitioned write, one task per
month after repartitioning on it); each folder's single part file is then
renamed to crimes_<label>_<month>.csv next to the others. Every value is
double-quoted with inner quotes doubled, NULL is an empty unquoted field, and
nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import AUDIT_DISTRICT, CRIMES_SCHEMA, EXPORT_COLUMNS
from ..session import fresh_dir
from .store import escape_partition_value

# Reading options: a quoted empty field is '' and an unquoted empty field is
# NULL; U+0000 never occurs in a field, so no text is mistaken for NULL.
CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
                    "encoding": "UTF-8", "header": "true", "multiLine": "true"}


def csv_field(c: str, dtype: str):
    """A value as a CSV field: double-quoted with inner quotes doubled; NULL is
    an empty, unquoted field (so it stays distinct from '')."""
    col = F.col(c)
    if dtype == "timestamp":
        text = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    elif dtype == "date":
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _replace(spark: SparkSession, src, dst) -> None:
    """Move ``src`` to ``dst``, replacing an earlier export of the same name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)


def export_csv(crimes: DataFrame, out_dir: str, label: str = AUDIT_DISTRICT, header: bool = True) -> DataFrame:
    """Write crimes_<label>_<month>.csv per source_month into ``out_dir``,
    replacing files of the same name. Returns (file_name, rows).

    Lines are formatted by column expressions and written as text, one task
    per month; the header line sorts first within each month's partition.
    """
    spark = crimes.sparkSession
    types = dict(crimes.dtypes)
    line = F.concat_ws(",", *[csv_field(c, types[c]) for c in EXPORT_COLUMNS])
    data = crimes.select("source_month", F.lit(1).alias("_k"), line.alias("value"))
    counts = data.groupBy("source_month").agg(F.count(F.lit(1)).alias("rows")).collect()
    if not counts:
        return spark.createDataFrame([], "file_name string, rows bigint")
    if header:
        head = ",".join(f'"{c}"' for c in EXPORT_COLUMNS)
        heads = data.select("source_month").distinct().select("source_month", F.lit(0).alias("_k"),
                                                               F.lit(head).alias("value"))
        data = heads.unionByName(data)
    staging = fresh_dir(spark, "csv-staging")
    (data.repartition("source_month").sortWithinPartitions("source_month", "_k")
     .select("source_month", "value").write.partitionBy("source_month")
     .option("maxRecordsPerFile", 0).text(staging))
    fs, jvm = _fs(spark, out_dir)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(out_dir))
    result = []
    for r in counts:
        month = r["source_month"]
        folder = jvm.org.apache.hadoop.fs.Path(f"{staging}/source_month={escape_partition_value(spark, month)}")
        parts = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"month {month} was written as {len(parts)} files instead of one")
        name = f"crimes_{label}_{month}.csv"
        _replace(spark, parts[0], jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{name}"))
        result.append((name, int(r["rows"])))
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return spark.createDataFrame(result, "file_name string, rows bigint")


def read_csv_export(spark: SparkSession, path: str, label: str = "*") -> DataFrame:
    """Read files made by export_csv (of one ``label`` or of all) back with the declared
    types; source_month comes from each file's name."""
    schema = CRIMES_SCHEMA.fields[:-1]
    from pyspark.sql import types as T
    df = (spark.read.schema(T.StructType(schema)).options(**CSV_READ_OPTIONS)
          .option("pathGlobFilter", f"crimes_{label}_*.csv").csv(path))
    name = F.element_at(F.split(F.col("_metadata.file_name"), "_"), -1)
    return df.withColumn("source_month", F.regexp_replace(name, r"\.csv$", ""))
