"""Declared layouts of the modelled tables."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 3)

# The trip fact, in its declared column order.  Writes of the fact are
# blocked unless a frame has exactly these names and types.
FACT_TRIPS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("pickup_borough", T.StringType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("dropoff_borough", T.StringType()),
    T.StructField("dropoff_zone", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", DEC),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("trip_duration_minutes", T.LongType()),
    T.StructField("fare_amount", DEC),
    T.StructField("extra", DEC),
    T.StructField("mta_tax", DEC),
    T.StructField("tip_amount", DEC),
    T.StructField("tolls_amount", DEC),
    T.StructField("ehail_fee", DEC),
    T.StructField("improvement_surcharge", DEC),
    T.StructField("total_amount", DEC),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("payment_type_description", T.StringType()),
])

# Staged green trips; yellow has the same minus trip_type and ehail_fee.
STAGED_GREEN_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
]
STAGED_YELLOW_COLUMNS = [c for c in STAGED_GREEN_COLUMNS if c not in ("trip_type", "ehail_fee")]

# The key that identifies one trip across repeated deliveries.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# One layout for green and yellow files in the interval cleansing.
NORMALIZED_TRIPS = T.StructType([
    T.StructField("service_type", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", DEC),
    T.StructField("extra", DEC),
    T.StructField("mta_tax", DEC),
    T.StructField("tip_amount", DEC),
    T.StructField("tolls_amount", DEC),
    T.StructField("ehail_fee", DEC),
    T.StructField("improvement_surcharge", DEC),
    T.StructField("total_amount", DEC),
    T.StructField("airport_fee", DEC),
    T.StructField("congestion_surcharge", DEC),
])

# The ten money columns that the cleansing makes non-negative.
CLEANSED_AMOUNTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "airport_fee", "congestion_surcharge",
]

# One ride message of the ride topic, as its JSON fields are typed.
RIDE_MESSAGE = T.StructType([
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

# Envelope of a message in a topic folder.
TOPIC_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# The same in a topic with several partitions; ``message_id`` rises over all of them.
PARTITIONED_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# All columns of the monthly green and yellow files; a file holds some of them.
MONTH_FILES = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("trip_type", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
])

# The lookups as their CSV files bring them: code first, then the name it stands for (a zone's after its borough).
LOOKUPS = {
    "taxi_zones": T.StructType([
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]),
    "payment_types": T.StructType([
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]),
    "payment_methods": T.StructType([
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("payment_type_name", T.StringType()),
    ]),
}
