"""Column lists, table schemas and limits shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen canonical flight columns, in the order every cleaner writes them.
CANONICAL_COLUMNS = [
    "YEAR", "MONTH", "DAY", "AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT", "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY",
    "DEPARTURE_TIME", "CANCELLED", "CANCELLATION_REASON",
]

CANONICAL_SCHEMA = T.StructType([
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("AIRLINE", T.StringType()),
    T.StructField("TAIL_NUMBER", T.StringType()),
    T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("DESTINATION_AIRPORT", T.StringType()),
    T.StructField("DISTANCE", T.IntegerType()),
    T.StructField("ARRIVAL_DELAY", T.IntegerType()),
    T.StructField("DEPARTURE_DELAY", T.IntegerType()),
    T.StructField("DEPARTURE_TIME", T.StringType()),
    T.StructField("CANCELLED", T.IntegerType()),
    T.StructField("CANCELLATION_REASON", T.StringType()),
])

# Raw columns each cleaner reads; any other raw column is ignored.
RAW_2015_COLUMNS = [
    "YEAR", "MONTH", "DAY", "AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT", "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY",
    "DEPARTURE_TIME", "CANCELLED", "CANCELLATION_REASON",
]
RAW_2023_COLUMNS = [
    "FlightDate", "Airline", "Tail_Number", "Dep_Airport", "Arr_Airport",
    "Distance_type", "Arr_Delay", "Dep_Delay", "DepTime_label",
]

# Staging flight table; CANCELLED comes before DEPARTURE_TIME here.
STAGED_FLIGHT_SCHEMA = T.StructType([
    T.StructField("FLIGHT_ID", T.LongType()),
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("AIRLINE", T.StringType()),
    T.StructField("TAIL_NUMBER", T.StringType()),
    T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("DESTINATION_AIRPORT", T.StringType()),
    T.StructField("DISTANCE", T.IntegerType()),
    T.StructField("ARRIVAL_DELAY", T.IntegerType()),
    T.StructField("DEPARTURE_DELAY", T.IntegerType()),
    T.StructField("CANCELLED", T.BooleanType()),
    T.StructField("DEPARTURE_TIME", T.StringType()),
    T.StructField("CANCELLATION_REASON", T.StringType()),
])

STAGED_AIRLINE_SCHEMA = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRLINE", T.StringType()),
])

STAGED_AIRPORT_SCHEMA = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRPORT", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
])

# Text limits of the staging tables (VARCHAR lengths).
FLIGHT_TEXT_LIMITS = {
    "AIRLINE": 10,
    "ORIGIN_AIRPORT": 10,
    "DESTINATION_AIRPORT": 10,
    "TAIL_NUMBER": 20,
    "CANCELLATION_REASON": 50,
}
AIRLINE_TEXT_LIMITS = {"IATA_CODE": 10, "AIRLINE": 100}
AIRPORT_TEXT_LIMITS = {"IATA_CODE": 10, "AIRPORT": 100, "CITY": 50, "STATE": 50}

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("DateKey", T.LongType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Day", T.IntegerType()),
])

DIM_AIRLINE_SCHEMA = T.StructType([
    T.StructField("AirlineKey", T.LongType()),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("Airline", T.StringType()),
])

DIM_AIRPORT_SCHEMA = T.StructType([
    T.StructField("AirportKey", T.LongType()),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("Airport", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
])

FACT_FLIGHT_SCHEMA = T.StructType([
    T.StructField("FlightID", T.LongType()),
    T.StructField("DateKey", T.LongType()),
    T.StructField("AirlineKey", T.LongType()),
    T.StructField("OriginAirportKey", T.LongType()),
    T.StructField("DestAirportKey", T.LongType()),
    T.StructField("Distance", T.IntegerType()),
    T.StructField("ArrivalDelay", T.IntegerType()),
    T.StructField("DepartureDelay", T.IntegerType()),
    T.StructField("CancelledFlag", T.BooleanType()),
    T.StructField("DepartureTime", T.StringType()),
    T.StructField("CancelReason", T.StringType()),
    T.StructField("SourceYear", T.IntegerType()),
])

WAREHOUSE_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_airline": DIM_AIRLINE_SCHEMA,
    "dim_airport": DIM_AIRPORT_SCHEMA,
    "fact_flight": FACT_FLIGHT_SCHEMA,
}

# Years loaded by default, in load order.
DEFAULT_YEARS = (2015, 2022, 2023)

# Dimension tables are bounded by the domain (carriers, airports, calendar
# days); joins broadcast them only after checking they stay below this size.
DIMENSION_BROADCAST_ROWS = 2_000_000
