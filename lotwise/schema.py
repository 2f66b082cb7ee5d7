"""Column names, schemas and code lists for the parcel snapshots and sales."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PARCEL_ID = "parcelid"
SNAPSHOT_YEAR = "snapshot_year"
PARCEL_KEY = [SNAPSHOT_YEAR, PARCEL_ID]
LABEL = "logerror"
SALE_DATE = "transactiondate"
SALE_KEY = "sale_key"
ZIP = "regionidzip"
COORDINATES = ["latitude", "longitude"]

YEARS = (2016, 2017)
BASE_YEAR = 2016
OUTLIER_THRESHOLD = 0.4

FLAGS = ["hashottuborspa", "fireplaceflag", "taxdelinquencyflag"]
CENSUS_IDS = ["censustractandblock", "rawcensustractandblock"]
TEXT_CODES = ["propertycountylandusecode", "propertyzoningdesc"]
# Read these from CSV as strings: numeric types would drop leading zeros and lose precision on long IDs.
TEXT_COLUMNS = [*FLAGS, *CENSUS_IDS, *TEXT_CODES]

# Snapshot columns after the parcel ID, in the order of the assessors' source files.
PARCEL_ATTRIBUTES = [
    "airconditioningtypeid",
    "architecturalstyletypeid",
    "basementsqft",
    "bathroomcnt",
    "bedroomcnt",
    "buildingclasstypeid",
    "calculatedbathnbr",
    "decktypeid",
    "finishedfloor1squarefeet",
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "finishedsquarefeet13",
    "finishedsquarefeet15",
    "finishedsquarefeet50",
    "fips",
    "garagecarcnt",
    "garagetotalsqft",
    "hashottuborspa",
    "heatingorsystemtypeid",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "pooltypeid10",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "rawcensustractandblock",
    "regionidcounty",
    "regionidzip",
    "roomcnt",
    "storytypeid",
    "threequarterbathnbr",
    "typeconstructiontypeid",
    "yardbuildingsqft26",
    "yearbuilt",
    "fireplaceflag",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "taxdelinquencyflag",
    "censustractandblock",
]
NUMERIC_ATTRIBUTES = [name for name in PARCEL_ATTRIBUTES if name not in TEXT_COLUMNS]

SNAPSHOT_SCHEMA = StructType(
    [
        StructField(PARCEL_ID, LongType()),
        *(
            StructField(name, StringType() if name in TEXT_COLUMNS else DoubleType())
            for name in PARCEL_ATTRIBUTES
        ),
    ]
)
SALES_SCHEMA = StructType(
    [
        StructField(PARCEL_ID, LongType()),
        StructField(SALE_DATE, DateType()),
        StructField(LABEL, DoubleType()),
    ]
)

# The assessors' code lists. Each raw code is encoded as its zero-based index in the list.
CODE_LISTS = {
    "heatingorsystemtypeid": [*range(1, 26)],
    "propertylandusetypeid": [
        31,
        46,
        47,
        *range(246, 249),
        *range(260, 272),
        *range(273, 277),
        279,
        290,
        291,
    ],
    "storytypeid": [*range(1, 36)],
    "airconditioningtypeid": [*range(1, 14)],
    "architecturalstyletypeid": [*range(1, 28)],
    "typeconstructiontypeid": [*range(1, 19)],
    "buildingclasstypeid": [*range(1, 6)],
    "regionidcounty": [2061, 3101, 1286],
    "fips": [6111, 6037, 6059],
}

# Columns excluded from models by default: mostly null, uninformative, or harmful to accuracy.
DROP_GROUPS = {
    "missing": [
        "buildingclasstypeid",
        "architecturalstyletypeid",
        "storytypeid",
        "finishedsquarefeet13",
        "basementsqft",
        "yardbuildingsqft26",
    ],
    "unuseful": [
        "fireplaceflag",
        "decktypeid",
        "pooltypeid10",
        "typeconstructiontypeid",
        "regionidcounty",
        "fips",
    ],
    "bad": ["propertycountylandusecodeid", "propertyzoningdescid"],
}
