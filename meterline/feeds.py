"""One declarative recipe per trip feed.

The four feeds differ only in data: column spellings, which columns are
filled with 0, which are cast to float, and whether a zero duration means
"unknown" and speeds are imputed from the file's mean. ``clean_trips`` in
``meterline.operators.cleaning`` interprets a ``FeedSpec``; nothing else in the
package hard-codes a feed's columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    name: str                      # short feed name used in reports
    folder: str                    # raw folder, also the URL classification token
    route_token: str               # token tested against a file's base name
    raw_table: str                 # name of the raw trip table
    table: str                     # name of the cleaned table
    csv_folder: str                # folder of the per-file CSV export
    pickup: str
    dropoff: str
    timestamps: tuple[str, ...]    # columns parsed to timestamps
    fill_zero: tuple[str, ...]     # NULL (and NaN) become 0
    cast_float: tuple[str, ...]    # cast to float at the end, in this order
    zero_duration_is_null: bool    # yellow/green: a zero duration is unknown
    distance: str | None           # distance column (miles), None if absent
    impute: bool = False           # fill speed and passenger count from file means
    passenger: str | None = None
    fare: str | None = None        # fare column used by reports
    tip: str | None = None         # tip column used by reports
    source: str = "source_file"
    derived: tuple[str, ...] = field(default=("trip_duration",))

    @property
    def required(self) -> tuple[str, ...]:
        """Input columns the recipe names, in recipe order, plus ``source_file``."""
        cols: list[str] = []
        for c in (*self.timestamps, *self.fill_zero, *self.cast_float, self.distance or ""):
            if c and c not in self.derived and c not in cols:
                cols.append(c)
        if self.passenger and self.passenger not in cols:
            cols.append(self.passenger)
        cols.append(self.source)
        return tuple(cols)


# Columns of each recipe, spelled as the cleaned tables spell them.
# Declared schemas of the raw trip tables, used by streaming reads.
RAW_SCHEMAS = {
    "yellow": (
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, airport_fee double, source_file string"
    ),
    "green": (
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
        "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
        "total_amount double, payment_type double, trip_type double, congestion_surcharge double, "
        "source_file string"
    ),
    "fhv": (
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
        "PUlocationID double, DOlocationID double, SR_Flag int, Affiliated_base_number string, "
        "source_file string"
    ),
    "fhvhv": (
        "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
        "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, trip_miles double, "
        "trip_time bigint, base_passenger_fare double, tolls double, bcf double, sales_tax double, "
        "congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
        "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, "
        "wav_request_flag string, wav_match_flag string, source_file string"
    ),
}

NUMERIC_TYPES = ("bigint", "int", "double")


def numeric_columns(feed_name: str) -> tuple[str, ...]:
    """The feed's columns that hold numbers; the cleaning casts them all to float."""
    columns = (column.split() for column in RAW_SCHEMAS[feed_name].split(", "))
    return tuple(name for name, kind in columns if kind in NUMERIC_TYPES)


YELLOW = FeedSpec(
    name="yellow",
    folder="yellow_tripdata",
    route_token="yellow",
    raw_table="yellow_trips",
    table="YellowTaxi",
    csv_folder="YelloTaxi",  # the export folder keeps this historical spelling
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    timestamps=("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    fill_zero=("airport_fee", "congestion_surcharge"),
    cast_float=(*numeric_columns("yellow"), "trip_duration", "average_speed"),
    zero_duration_is_null=True,
    distance="trip_distance",
    impute=True,
    passenger="passenger_count",
    fare="fare_amount",
    tip="tip_amount",
    derived=("trip_duration", "average_speed"),
)

GREEN = FeedSpec(
    name="green",
    folder="green_tripdata",
    route_token="green",
    raw_table="green_trips",
    table="GreenTaxi",
    csv_folder="GreenTaxi",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    timestamps=("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    fill_zero=("congestion_surcharge", "ehail_fee"),
    cast_float=(*numeric_columns("green"), "trip_duration", "average_speed"),
    zero_duration_is_null=True,
    distance="trip_distance",
    impute=True,
    passenger="passenger_count",
    fare="fare_amount",
    tip="tip_amount",
    derived=("trip_duration", "average_speed"),
)

FHV = FeedSpec(
    name="fhv",
    folder="fhv_tripdata",
    route_token="fhv_trip",
    raw_table="fhv_trips",
    table="HiredTaxi",
    csv_folder="HiredTaxi",
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    timestamps=("pickup_datetime", "dropOff_datetime"),
    fill_zero=("PUlocationID", "DOlocationID", "SR_Flag"),
    cast_float=(*numeric_columns("fhv"), "trip_duration"),
    zero_duration_is_null=False,
    distance=None,
)

FHVHV = FeedSpec(
    name="fhvhv",
    folder="fhvhv_tripdata",
    route_token="fhvhv_trip",
    raw_table="fhvhv_trips",
    table="HighVolumeHiredTaxi",
    csv_folder="HighVolumeHiredTaxi",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    timestamps=("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"),
    fill_zero=("PULocationID", "DOLocationID", "airport_fee", "congestion_surcharge"),
    cast_float=(*numeric_columns("fhvhv"), "wav_match_flag", "trip_duration"),
    zero_duration_is_null=False,
    distance="trip_miles",
    fare="base_passenger_fare",
    tip="tips",
)

OBJECT_EVENTS_SCHEMA = (
    "event_id bigint, bucket string, object_name string, generation bigint, size_bytes bigint, "
    "event_type string, event_time timestamp_ntz, publish_time timestamp_ntz"
)
LISTING_PAGES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

# Routing order matters: the first token found in a file's base name wins.
FEEDS: tuple[FeedSpec, ...] = (YELLOW, GREEN, FHV, FHVHV)
BY_NAME = {f.name: f for f in FEEDS}
BY_FOLDER = {f.folder: f for f in FEEDS}

# Folder tokens in the order the listing-page classifier tests them.
URL_FEED_TOKENS = ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")

UNKNOWN_FOLDER = "unknown"


def feed(name: str) -> FeedSpec:
    return BY_NAME[name]


def route_file_name(name: str) -> FeedSpec | None:
    """Feed of a file from its base name (first token found), or None.

    The same rule as ``functions.columns.route_feed``, for file lists held
    on the driver (paths, not rows).
    """
    for spec in FEEDS:
        if spec.route_token in name:
            return spec
    return None
