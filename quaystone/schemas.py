"""Declared schemas of the raw inputs, staging tables, star tables and zones."""

from __future__ import annotations

import re

from pyspark.sql import types as T


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a struct schema (``a string, b bigint``)."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


_TYPES = {
    "string": T.StringType(),
    "array<string>": T.ArrayType(T.StringType()),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,0)": T.DecimalType(18, 0),
}


def struct(spec: str) -> T.StructType:
    """Build a StructType of nullable fields from ``name type, name type`` text
    (the flat column types the tables use)."""
    fields = []
    for item in re.split(r",(?![^()]*\))", spec):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Activity log record (JSON logs), without the file it arrived in.
LISTEN_EVENT = struct(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status int, "
    "ts bigint, userAgent string, userId string")
LISTEN_EVENT_COLUMNS = LISTEN_EVENT.fieldNames()

# Song metadata object (one JSON object per song file).
SONG = struct(
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int")

# Header of the daily event CSV files, in file order.
EVENT_CSV_HEADER = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId"]

# Typed record of an event CSV file.
EVENT_CSV = struct(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status int, "
    "ts bigint, userId bigint")

# Numeric fields of the event CSV and the type each must parse as.
EVENT_CSV_NUMERIC = {
    "itemInSession": "int", "status": "int", "sessionId": "bigint", "ts": "bigint",
    "userId": "bigint", "length": "double", "registration": "double"}

# The 11 columns of the filtered event extract, in order.
EVENT_EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId"]

# The extract read back typed, by position.
EVENT_EXTRACT_TYPED = struct(
    "artist string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, sessionId int, song string, userId int")

# Warehouse staging tables.
EVENTS_STAGE = struct(
    "artist_id string, auth string, first_name string, gender string, "
    "item_in_session string, last_name string, length double, level string, "
    "location string, method string, page string, registration string, "
    "session_id string, song_title string, status string, ts string, "
    "user_agent string, user_id string")
SONGS_STAGE = SONG

# Warehouse star.
WAREHOUSE_SONGPLAYS = struct(
    "songplay_id bigint, start_time timestamp_ntz, user_id string, level string, "
    "song_id string, artist_id string, session_id string, location string, "
    "user_agent string")
WAREHOUSE_USERS = struct(
    "user_id string, first_name string, last_name string, gender string, level string")
WAREHOUSE_SONGS = struct(
    "song_id string, title string, artist_id string, year int, duration double")
WAREHOUSE_ARTISTS = struct(
    "artist_id string, name string, location string, latitude double, longitude double")
WAREHOUSE_TIME = struct(
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
    "weekday int")

# Hourly staging and star.
STAGING_EVENTS = struct(
    "artist string, auth string, firstname string, gender string, iteminsession int, "
    "lastname string, length decimal(18,0), level string, location string, "
    "method string, page string, registration decimal(18,0), sessionid int, "
    "song string, status int, ts bigint, useragent string, userid int")
STAGING_SONGS = struct(
    "num_songs int, artist_id string, artist_name string, artist_latitude decimal(18,0), "
    "artist_longitude decimal(18,0), artist_location string, song_id string, "
    "title string, duration decimal(18,0), year int")
HOURLY_SONGPLAYS = struct(
    "playid string, start_time timestamp_ntz, userid int, level string, songid string, "
    "artistid string, sessionid int, location string, user_agent string")
HOURLY_USERS = struct(
    "userid int, first_name string, last_name string, gender string, level string")
HOURLY_SONGS = struct(
    "songid string, title string, artistid string, year int, duration decimal(18,0)")
HOURLY_ARTISTS = struct(
    "artistid string, name string, location string, lattitude decimal(18,0), "
    "longitude decimal(18,0)")
HOURLY_TIME = struct(
    "start_time timestamp_ntz, hour int, day int, week int, month string, year int, "
    "weekday string")

# Rows that broke a rule of the hourly star's tables.
REJECTS = struct("run_id string, table_name string, broken_rules array<string>, record string")

# Lakehouse zones.
CUSTOMER = struct(
    "customerName string, email string, phone string, birthDay string, "
    "serialNumber string, registrationDate bigint, lastUpdateDate bigint, "
    "shareWithResearchAsOfDate bigint, shareWithPublicAsOfDate bigint, "
    "shareWithFriendsAsOfDate bigint")
CUSTOMER_CURATED = struct(
    "customername string, email string, phone string, birthday string, "
    "serialnumber string, registrationdate bigint, lastupdatedate bigint, "
    "sharewithresearchasofdate bigint, sharewithpublicasofdate bigint, "
    "sharewithfriendsasofdate bigint")
ACCELEROMETER = struct("user string, timestamp bigint, x double, y double, z double")
STEP_TRAINER = struct(
    "sensorReadingTime bigint, serialNumber string, distanceFromObject int")
STEP_TRAINER_TRUSTED = struct(
    "sensorreadingtime bigint, serialnumber string, distancefromobject int")
MACHINE_LEARNING = struct(
    "user string, x double, y double, z double, sensorreadingtime bigint, "
    "serialnumber string, distancefromobject int")

# Landing zone name -> declared schema of its records.
LANDING_SCHEMAS = {
    "customer": CUSTOMER,
    "accelerometer": ACCELEROMETER,
    "step_trainer": STEP_TRAINER,
}

# Column comments used when registering zone tables.
COLUMN_COMMENTS = {
    "customerName": "Customer full name",
    "email": "Customer e-mail, the key of accelerometer readings",
    "phone": "Customer phone number",
    "birthDay": "Birth date as text",
    "serialNumber": "Serial number of the customer's step trainer",
    "registrationDate": "Sign-up time, epoch milliseconds",
    "lastUpdateDate": "Time of this record version, epoch milliseconds",
    "shareWithResearchAsOfDate": "Research consent time; null or 0 means none",
    "shareWithPublicAsOfDate": "Public sharing consent time; null or 0 means none",
    "shareWithFriendsAsOfDate": "Friends sharing consent time; null or 0 means none",
    "user": "E-mail of the phone's owner",
    "timestamp": "Reading time, epoch milliseconds",
    "x": "Acceleration along x",
    "y": "Acceleration along y",
    "z": "Acceleration along z",
    "sensorReadingTime": "Reading time, epoch milliseconds",
    "distanceFromObject": "Distance measured by the device, centimetres",
}
