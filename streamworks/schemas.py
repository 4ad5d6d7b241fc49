"""Declared schemas of every landed table and every decoded record.

Jobs read with these instead of inferring, so a dirty file can never change a
column's type (inference would, for instance, turn vendor ``"01"`` into 1).
"""

import re

from pyspark.sql.types import (
    LongType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "decimal(12,2)": DecimalType(12, 2),
}


def _fields(spec: str) -> StructType:
    """A flat, all-nullable schema from ``"name type, name type"`` text."""
    items = re.split(r",(?![^()]*\))", spec)
    return StructType([StructField(n, _TYPES[t]) for n, t in (item.split() for item in items)])

#: Landed topic records: one row per broker record, payload as UTF-8 text.
SENSOR_FEED = _fields(
    "topic string, topic_partition int, topic_offset bigint, publish_ts timestamp, payload string")
COIN_FEED = _fields(
    "topic string, topic_offset bigint, publish_ts timestamp, payload string")

CAR_MODELS = _fields("model_id int, car_brand string, car_model string")
CAR_COLORS = _fields("color_id int, color_name string")
FLEET = _fields("car_id bigint, driver_id bigint, model_id int, color_id int")

#: Fields of a reading payload and their JSON kinds.
READING_FIELDS = {
    "event_id": "string",
    "event_time": "string",
    "car_id": "bigint",
    "speed": "int",
    "rpm": "int",
    "gear": "int",
}

ENRICHED_READING = _fields(
    "event_id string, event_time timestamp, car_id bigint, driver_id bigint, car_brand string, "
    "car_model string, color_name string, speed int, rpm int, gear int, expected_gear int")

#: The 20 text fields of the trip feed, in feed order.
TRIP_FIELDS = [
    "vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "ratecodeid", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "trip_type",
]
TRIP_RECORDS = _fields(", ".join(f"{f} string" for f in TRIP_FIELDS))

#: Fields of a coin quote payload and their JSON kinds.
QUOTE_FIELDS = {
    "id": "string",
    "current_price": "double",
    "total_volume": "double",
    "market_cap": "double",
    "last_updated": "string",
}

CHAT_MESSAGES = _fields(
    "message_id bigint, chat_id bigint, user_id bigint, user_user_name string, "
    "user_first_name string, user_last_name string, text string, sent_ts timestamp")
OFFER_RESPONSES = _fields(
    "response_id bigint, message_id bigint, request_kind string, origin_city string, "
    "dest_city string, dep_date string, return_date string, received_ts timestamp, body string")
FARE_REQUESTS = _fields(
    "request_id bigint, version int, origin_city string, dest_city string, dep_date string, "
    "return_date string, user_id bigint, chat_id bigint, user_last_name string, "
    "user_user_name string, user_first_name string, carrier string, request_type string, "
    "duration string, price_total string, price_currency string, cabin string, "
    "current_ts timestamp, is_active int")
USER_ACTIONS = _fields(
    "user_id bigint, name string, action string, action_time string, subscribe int")
STOCK_BOARD = _fields(
    "symbol string, company_name string, sector string, price double, target_price double, "
    "updated_at timestamp")
APP_LOG_LINES = _fields("line string")
STOCK_BOT_MESSAGES = _fields(
    "message_id bigint, chat_id bigint, user_name string, text string, sent_ts timestamp")
REST_PAGES = _fields(
    "page_id bigint, feed string, request_url string, poll_no bigint, page_no bigint, "
    "fetched_ts timestamp, http_status int, body string")
#: A change of a filing, as published to the jobs topic.
FILING_CHANGE = _fields(
    "job_id string, poll_no bigint, change string, job_status string, "
    "latest_action_date string, initial_cost string")
#: A subscribe or unsubscribe command, as published to the actions topic.
BOT_ACTION = _fields(
    "message_id bigint, user_id bigint, name string, action string, action_time string, "
    "subscribe int")

#: Landed table name to its schema.
TABLES = {
    "sensor_feed": SENSOR_FEED,
    "coin_feed": COIN_FEED,
    "car_models": CAR_MODELS,
    "car_colors": CAR_COLORS,
    "fleet": FLEET,
    "trip_records": TRIP_RECORDS,
    "chat_messages": CHAT_MESSAGES,
    "offer_responses": OFFER_RESPONSES,
    "fare_requests": FARE_REQUESTS,
    "user_actions": USER_ACTIONS,
    "stock_board": STOCK_BOARD,
    "app_log_lines": APP_LOG_LINES,
    "stock_bot_messages": STOCK_BOT_MESSAGES,
    "rest_pages": REST_PAGES,
}

#: Clean trips as stored by the trip file and database loads.
CLEAN_TRIPS = _fields(
    "vendorid string, pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
    "dropoff_latitude double, passenger_count int, trip_distance double, "
    "tip_amount decimal(12,2), total_amount decimal(12,2), hourd int, minuted int, "
    "secondd int, dayofweek int, week_day_full string")
