"""Input table readers and the declared schemas of the housing and restaurant datasets."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.sources import filesystem
from gapfit.sources.csv import read_csv

# Table schemas, with columns in storage order.
PROPERTIES_SCHEMA = """
    parcelid bigint, airconditioningtypeid int, architecturalstyletypeid int, basementsqft int,
    bathroomcnt double, bedroomcnt double, buildingclasstypeid int, buildingqualitytypeid int,
    calculatedbathnbr double, decktypeid int, finishedfloor1squarefeet int,
    calculatedfinishedsquarefeet double, finishedsquarefeet12 int, finishedsquarefeet13 int,
    finishedsquarefeet15 int, finishedsquarefeet50 int, finishedsquarefeet6 int, fips int,
    fireplacecnt int, fullbathcnt int, garagecarcnt int, garagetotalsqft int,
    hashottuborspa boolean, heatingorsystemtypeid int, latitude int, longitude int,
    lotsizesquarefeet double, poolcnt int, poolsizesum int, pooltypeid10 int, pooltypeid2 int,
    pooltypeid7 int, propertycountylandusecode string, propertylandusetypeid int,
    propertyzoningdesc string, rawcensustractandblock double, regionidcity int,
    regionidcounty int, regionidneighborhood int, regionidzip int, roomcnt double,
    storytypeid int, threequarterbathnbr int, typeconstructiontypeid int, unitcnt int,
    yardbuildingsqft17 int, yardbuildingsqft26 int, yearbuilt double, numberofstories int,
    fireplaceflag boolean, structuretaxvaluedollarcnt double, taxvaluedollarcnt double,
    assessmentyear int, landtaxvaluedollarcnt double, taxamount double,
    taxdelinquencyflag string, taxdelinquencyyear int, censustractandblock bigint
"""
TRANSACTIONS_SCHEMA = "parcelid bigint, logerror double, transactiondate date"
RESTAURANTS_SCHEMA = f"""
    restaurant_id bigint, open_date string, city string, city_group string, restaurant_type string,
    {", ".join(f"p{i} {'int' if i % 5 else 'double'}" for i in range(1, 38))},
    revenue double
"""
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "properties_2016": PROPERTIES_SCHEMA,
    "properties_2017": PROPERTIES_SCHEMA,
    "transactions_2016": TRANSACTIONS_SCHEMA,
    "transactions_2017": TRANSACTIONS_SCHEMA,
    "restaurants": RESTAURANTS_SCHEMA,
    "property_lines": LINES_SCHEMA,
    "transaction_lines": LINES_SCHEMA,
    "restaurant_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.parquet`` file or directory as Parquet, and any other path as CSV with a header."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv(spark, path)


def find_table(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return the path of the first of `names` in `data_dir`, as Parquet, CSV or a directory."""
    for name in names:
        for suffix in (".parquet", ".csv", ""):
            if filesystem.exists(spark, f"{data_dir}/{name}{suffix}"):
                return f"{data_dir}/{name}{suffix}"
    raise FileNotFoundError(f"{data_dir} holds no table named {' or '.join(names)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path under `data_dir` for a table in `SCHEMAS`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from `data_dir` as a streaming file source.

    By default the backlog is processed in one micro-batch, because every micro-batch rereads the
    static tables it is joined to.
    """
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default Spark ignores a file whose timestamp is a week older than the newest it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)
