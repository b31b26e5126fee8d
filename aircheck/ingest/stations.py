"""Station attributes: display name, local flag, coordinates and brand.

The station list grows with the number of networks, so a broadcast join is only used up to a size threshold. Above
that, a salted join spreads the rows of hot stations across tasks to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.functions.text import to_title_case

MAX_INLINE_RULES = 100
MAX_BROADCAST_STATIONS = 500_000

_NUM_SALT_BUCKETS = 64


def station_name(station_id: Column | str = "station_id") -> Column:
    """A display name made from the id: ``AB_80S_CD-EF`` gives ``Ab 80S Cd-Ef``."""
    return to_title_case(F.replace(station_id, F.lit("_"), F.lit(" ")))


def is_local() -> Column:
    """Return whether the station list marks a station as local. This cannot be inferred from the id prefix."""
    return F.col("station_group").eqNullSafe("local")


def filter_geolocated_stations(stations: DataFrame) -> DataFrame:
    """Return the local stations that have both latitude and longitude."""
    return stations.filter(is_local()).select("station_id", "lat", "lon").dropna()


def attach_location(
    df: DataFrame, stations: DataFrame, max_broadcast: int = MAX_BROADCAST_STATIONS
) -> DataFrame:
    """Add ``is_local_station`` and, for local stations with coordinates, ``geo_location``."""
    point = F.when(F.isnotnull("lat") | F.isnotnull("lon"), F.struct("lat", "lon"))
    local_stations = stations.filter(is_local()).select(
        "station_id", F.lit(True).alias("is_local_station"), point.alias("geo_location")
    )
    if local_stations.count() <= max_broadcast:
        joined = df.join(F.broadcast(local_stations), "station_id", "left")
    else:
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
        replicated_stations = local_stations.withColumn(
            "_salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
        )
        joined = salted.join(replicated_stations, ["station_id", "_salt"], "left").drop(
            "_salt"
        )
    return joined.fillna(False, "is_local_station")


def attach_network(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``network_id``, dropping rows with no match in the station list."""
    return df.join(stations.select("station_id", "network_id"), "station_id")


def filter_monitored(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep only the rows for stations on the polling list."""
    return df.join(
        stations.filter("monitored").select("station_id"), "station_id", "left_semi"
    )


def attach_brand(
    df: DataFrame, brand_rules: DataFrame, max_inline: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``station_brand`` from the lowest-numbered rule whose prefix matches the station id, or null if none does.

    Up to ``max_inline`` rules are inlined as a single ``CASE`` expression to avoid a join. Larger rule sets are
    joined on the prefixes of the distinct station ids.
    """
    rules = brand_rules.select("rule_no", "id_prefix", "brand").take(max_inline + 1)
    station_id = F.col("station_id")
    if len(rules) <= max_inline:
        brand = F.when(station_id.isNull(), F.lit(None).cast("string"))
        for _, prefix, name in sorted(rules):
            brand = brand.when(station_id.startswith(prefix), name)
        return df.withColumn("station_brand", brand)

    prefixes = F.transform(
        F.sequence(F.lit(0), F.length(station_id)),
        lambda length: F.left(station_id, length),
    )
    brands = (
        df.select(station_id)
        .distinct()
        .withColumn("id_prefix", F.explode(prefixes))
        .join(brand_rules, "id_prefix")
        .groupBy(station_id)
        .agg(F.min_by("brand", "rule_no").alias("station_brand"))
    )
    return df.join(brands, "station_id", "left")


def build_station_directory(
    stations: DataFrame, responses: DataFrame, brand_rules: DataFrame
) -> DataFrame:
    """Return one row per listed or previously polled station, with its attributes and last poll time."""
    last_polls = responses.groupBy("station_id").agg(
        F.max("fetched_at").alias("last_polled_at")
    )
    return attach_brand(
        stations.join(last_polls, "station_id", "full"), brand_rules
    ).select(
        "station_id",
        F.isnotnull("station_group").alias("listed"),
        "station_group",
        station_name().alias("station_name"),
        "station_brand",
        is_local().alias("is_local_station"),
        F.when(is_local(), F.col("lat")).alias("lat"),
        F.when(is_local(), F.col("lon")).alias("lon"),
        "last_polled_at",
    )
