"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DURATION = "trip_duration"

TRIP_SCHEMA = build_schema(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=STRING,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)

# Raw files store integer columns as either INT32 or INT64. Widening them to LONG supports both.
RAW_FILE_SCHEMA = build_schema(
    **{
        field.name: LONG if field.dataType == INT else field.dataType
        for field in TRIP_SCHEMA
    }
)
LINEAGE_SCHEMA = build_schema(ingestion_timestamp=TIMESTAMP, source_file=STRING)
DERIVED_SCHEMA = build_schema(
    trip_duration=DOUBLE, pickuphour=INT, dayof_week=INT, month=INT
)
BRONZE_SCHEMA = build_schema(TRIP_SCHEMA, LINEAGE_SCHEMA)
SILVER_SCHEMA = build_schema(TRIP_SCHEMA, DERIVED_SCHEMA)

REQUEST_SCHEMA = build_schema(request_id=LONG, received_at=TIMESTAMP, body=STRING)
PREDICTION_SCHEMA = build_schema(
    id=LONG, predicted_trip_duration=DOUBLE, model_version=DOUBLE, created_at=TIMESTAMP
)
SERVED_PREDICTION_SCHEMA = build_schema(
    id=LONG,
    request_id=LONG,
    predicted_trip_duration=DOUBLE,
    model_version=DOUBLE,
    created_at=TIMESTAMP,
)
REQUEST_TRIP_SCHEMA = build_schema(
    build_schema(request_id=LONG, reported_at=TIMESTAMP), TRIP_SCHEMA
)

ROUTE_KEY = ("pulocationid", "dolocationid")

# Trips have no primary key. This natural key identifies a trip across duplicates, corrections and reversals.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEY)

# Charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Candidate numeric and categorical features for predicting trip duration.
MEASURES = (
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
DIMENSIONS = (
    "vendorid",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "pickuphour",
    "dayof_week",
    "month",
)
