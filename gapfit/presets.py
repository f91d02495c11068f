"""Column names and settings for the house-sale and restaurant datasets."""

PARCEL_ID = "parcelid"
LOGERROR = "logerror"
SALE_DATE = "transactiondate"
BUILDING_QUALITY = "buildingqualitytypeid"
CITY = "regionidcity"

# Flags where a missing value means false.
DEFAULT_FALSE_COLUMNS = ("fireplaceflag", "taxdelinquencyflag")

# Amounts where a missing value means 0, and counts where it means 1.
DEFAULT_ZERO_COLUMNS = (
    "fireplacecnt",
    "poolsizesum",
    "taxdelinquencyyear",
    "garagetotalsqft",
)
DEFAULT_ONE_COLUMNS = ("unitcnt",)
DEFAULT_FILL_VALUES = dict.fromkeys(DEFAULT_ZERO_COLUMNS, 0) | dict.fromkeys(
    DEFAULT_ONE_COLUMNS, 1
)

# Parcel columns that are known to be mostly null.
SPARSE_COLUMNS = (
    "buildingclasstypeid",
    "finishedsquarefeet13",
    "basementsqft",
    "storytypeid",
    "yardbuildingsqft26",
    "architecturalstyletypeid",
    "typeconstructiontypeid",
    "finishedsquarefeet6",
    "pooltypeid10",
    "decktypeid",
    "pooltypeid2",
    "hashottuborspa",
    "yardbuildingsqft17",
    "taxdelinquencyflag",
    "finishedsquarefeet15",
    "finishedfloor1squarefeet",
    "finishedsquarefeet50",
    "threequarterbathnbr",
    "pooltypeid7",
    "poolcnt",
    "numberofstories",
    "airconditioningtypeid",
    "garagecarcnt",
    "regionidneighborhood",
)

# Integer category codes used as decision tree features and imputation targets, in feature order.
CATEGORICAL_COLUMNS = (
    "buildingqualitytypeid",
    "heatingorsystemtypeid",
    "propertylandusetypeid",
    "regionidcity",
    "regionidzip",
    "regionidcounty",
)

# Administrative identifiers that no model uses.
OPAQUE_CODE_COLUMNS = (
    "fips",
    "rawcensustractandblock",
    "censustractandblock",
    "propertycountylandusecode",
    "propertyzoningdesc",
)

# Categorical parcel columns stored as strings.
TEXT_CATEGORICAL_COLUMNS = ("propertycountylandusecode", "propertyzoningdesc")

# Columns known only after a sale, excluded from the features to avoid leakage.
SALE_OUTCOME_COLUMNS = (LOGERROR, SALE_DATE)

# Numeric parcel features that remain after dropping the sparse columns, in feature order.
NUMERIC_COLUMNS = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedbathnbr",
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "fireplacecnt",
    "fullbathcnt",
    "garagetotalsqft",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "poolsizesum",
    "roomcnt",
    "unitcnt",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "assessmentyear",
    "landtaxvaluedollarcnt",
    "taxamount",
    "taxdelinquencyyear",
)

# Features of the logerror model, used when present in the input.
REGRESSORS = (*NUMERIC_COLUMNS, "garagecarcnt", "numberofstories", "poolcnt")

MODEL_COLUMNS = (PARCEL_ID, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)

RESTAURANT_ID = "restaurant_id"
REVENUE = "revenue"
SITE_SCORE_COLUMNS = tuple(f"p{number}" for number in range(1, 38))
RESTAURANT_CATEGORICAL_COLUMNS = ("restaurant_type", "city_group")
