"""Column names, declared schemas and fixed vocabularies of the well data."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sensor channels in export order.
CHANNELS = [
    "amps",
    "freq",
    "intake_pressure",
    "discharge_pressure",
    "intake_temp",
    "motor_temp",
    "vibration",
    "rate",
]

# Slope column -> channel. Drive frequency gets no slope.
SLOPES = {
    "slope_a": "amps",
    "slope_ip": "intake_pressure",
    "slope_dp": "discharge_pressure",
    "slope_it": "intake_temp",
    "slope_mt": "motor_temp",
    "slope_v": "vibration",
    "slope_r": "rate",
}
SLOPE_COLUMNS = list(SLOPES)

# Short codes used by the slope feature matrix and the classifier's examples.
SLOPE_SHORT_CODES = {
    "slope_a": "A",
    "slope_ip": "IP",
    "slope_dp": "DP",
    "slope_it": "IT",
    "slope_mt": "MT",
    "slope_v": "V",
    "slope_r": "R",
}

# "The five" channels of the shut-in rules; intake pressure is not among them.
SHUT_IN_CHANNELS = ["discharge_pressure", "intake_temp", "motor_temp", "vibration", "rate"]

# Channels whose distinct values decide whether a window varies.
VARIATION_CHANNELS = ["intake_pressure"] + SHUT_IN_CHANNELS

# Value a channel takes when a well never reports it.
CHANNEL_DEFAULTS = {
    "amps": 50.0,
    "freq": 50.0,
    "intake_pressure": 300.0,
    "discharge_pressure": 1000.0,
    "intake_temp": 150.0,
    "motor_temp": 180.0,
    "vibration": 0.5,
    "rate": 2000.0,
}

# Model inputs, in the order the models expect them.
DP_FEATURES = ["amps", "intake_pressure", "intake_temp", "motor_temp", "vibration"]
RATE_FEATURES = ["amps", "freq", "intake_pressure", "discharge_pressure"]

READINGS_SCHEMA = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("well", StringType()),
        StructField("uwi", StringType()),
        StructField("reading_time", TimestampNTZType()),
    ]
    + [StructField(c, DoubleType()) for c in CHANNELS]
    + [
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# Production sheet fields as uploaded, every one read as text.
PRODUCTION_TEXT_FIELDS = [
    "prod_date",
    "fwhp",
    "choke",
    "hours_on",
    "oil",
    "water",
    "gross",
    "gas",
    "wc",
    "gor",
    "cum_oil",
    "cum_oil_k",
]

# Typed production column -> sheet field, for the numeric fields.
PRODUCTION_NUMBERS = {
    "wellhead_pressure": "fwhp",
    "hours_on": "hours_on",
    "oil": "oil",
    "water": "water",
    "gross": "gross",
    "gas": "gas",
    "watercut": "wc",
    "gas_oil_ratio": "gor",
    "cum_oil": "cum_oil",
    "cum_oil_k": "cum_oil_k",
}
