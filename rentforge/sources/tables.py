"""Declared schemas and readers of the input tables.

Schemas are declared rather than inferred, so postal codes stay text (leading
zeros matter) and a scan never needs an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OFFERS_SCHEMA = T.StructType([
    T.StructField("scout_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("district_path", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("living_space", T.DoubleType()),
    T.StructField("no_rooms", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("year_constructed", T.IntegerType()),
    T.StructField("has_kitchen", T.BooleanType()),
    T.StructField("balcony", T.BooleanType()),
    T.StructField("garden", T.BooleanType()),
    T.StructField("cellar", T.BooleanType()),
    T.StructField("condition", T.StringType()),
    T.StructField("interior_qual", T.StringType()),
    T.StructField("heating_type", T.StringType()),
    T.StructField("firing_types", T.StringType()),
    T.StructField("base_rent", T.DoubleType()),
    T.StructField("service_charge", T.DoubleType()),
    T.StructField("total_rent", T.DoubleType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("living_space", T.DoubleType()),
    T.StructField("rooms", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("year_constructed", T.IntegerType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("heating_type", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("has_kitchen", T.BooleanType()),
    T.StructField("has_balcony", T.BooleanType()),
    T.StructField("has_garden", T.BooleanType()),
    T.StructField("cellar", T.BooleanType()),
])

AGREED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("agreed_rent", T.DoubleType()),
])

TREE_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("expm1", T.BooleanType()),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("exported_at", T.TimestampType()),
])

TREE_NODES_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("split_feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("default_left", T.BooleanType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("leaf_value", T.DoubleType()),
    T.StructField("cover", T.LongType()),
])

SCHEMAS = {
    "rental_offers": OFFERS_SCHEMA,
    "quote_requests": REQUESTS_SCHEMA,
    "agreed_rents": AGREED_SCHEMA,
    "tree_models": TREE_MODELS_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def version(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of a table's files; changes whenever the table is written."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(location):
        return ()
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in store.listStatus(location)))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known Parquet tables of ``base_dir`` with its declared types.

    Columns that the files lack stay absent, so checks can report them.
    """
    path = table_path(base_dir, name)
    present = set(spark.read.parquet(path).columns)
    return spark.read.schema(T.StructType([f for f in SCHEMAS[name] if f.name in present])).parquet(path)


def read_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_offers")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quote_requests")


def read_tree_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tree_models")


def read_tree_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tree_nodes")


# The dialect of the portal's export: quotes are doubled within quoted text, an empty
# field is null and a quoted empty field is an empty text.
CSV_DIALECT = {
    "header": "true", "encoding": "UTF-8", "lineSep": "\n", "quote": '"', "escape": '"', "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
BROKEN_RECORD = "broken_record"


def read_offers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read offers exported as headed CSV, with the declared types.

    Text may hold line breaks, so each file is read by one task; large exports
    come as many files. A record with a wrong number of fields or a value of the
    wrong type has its text in ``broken_record``, which is null for sound ones.
    """
    schema = T.StructType([*OFFERS_SCHEMA, T.StructField(BROKEN_RECORD, T.StringType())])
    # Without pruning, the fields of a record are counted whichever columns are read.
    # Empty fields stand for a text that no export holds, as Spark would take empty texts for null too.
    offers = (spark.read.schema(schema).options(**CSV_DIALECT, emptyValue="", nullValue="\0").option("multiLine", True)
              .option("enforceSchema", False).option("columnPruning", False)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN_RECORD).csv(path))
    if not offers.inputFiles():
        raise FileNotFoundError(f"no CSV file in {path}")
    return offers
