"""Position address enrichment as set-based joins.

Change event -> shard row -> address dictionary -> region, city, coordinates
-> nearby metro stations -> metro lines -> one transit document per position.
Lookups that were per-record queries become joins; the dimension tables are
broadcast only after a row-count check.  The radius search is a grid-cell
equi-join (no Cartesian product) and prefix matches on region names are
equi-joins on the names' prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.geofn import METRES_PER_DEGREE, haversine_m, lat_cell, lng_cell, lng_cell_deg
from driftline.functions.grouping import broadcast_if_small, join_null_safe, latest_per_key, positions_in_groups, top_k_per_group
from driftline.functions.textfn import strip_white_space

REGION_SUFFIXES = "省市区县"  # province, city, district and county suffixes removed before matching
CURRENT_REGION_MIN_ID = 1_000_000
RADIUS_M = 1000
MAX_STATIONS = 50


def read_shards(rows: DataFrame) -> DataFrame:
    """The position table of all shard databases as one table, with shard and server (shard parity)."""
    return rows.select("id", "shard", F.pmod(F.col("shard"), F.lit(2)).alias("server"), "corporation_id",
                       "address", "updated_at")


def read_shard_tables(spark, shards: dict[int, str], fmt: str = "parquet") -> DataFrame:
    """One table from per-shard sources ``{shard: path}``, each row tagged with its shard."""
    parts = [spark.read.format(fmt).load(path).withColumn("shard", F.lit(int(n))) for n, path in sorted(shards.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def read_shards_jdbc(spark, url_of_shard, table: str, shards, properties: dict | None = None,
                     partition_column: str = "id", bounds: tuple[int, int] | None = None,
                     partitions: int = 8) -> DataFrame:
    """The same table from numbered shard databases over JDBC, read in parallel ranges and unioned.

    ``url_of_shard(n)`` gives the JDBC URL of shard ``n`` (the parity of the
    shard number picks the server in the usual set-up).
    """
    parts = []
    for n in shards:
        reader = spark.read.format("jdbc").option("url", url_of_shard(n)).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if bounds is not None:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                      .option("upperBound", bounds[1]).option("numPartitions", partitions))
        parts.append(reader.load().withColumn("shard", F.lit(int(n))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def geocode_with_provider(addresses: DataFrame, gazetteer: DataFrame, make_provider) -> DataFrame:
    """As :func:`geocode`, but addresses the gazetteer lacks go, each once, to a user's geocoding provider.

    The provider returns ``(lng, lat, province, city, district)`` or raises;
    a failed lookup keeps ``(0, 0)`` and ``found`` false.
    """
    from driftline.operators.providers import apply_provider
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    known = geocode(addresses, gazetteer)
    misses = known.where(~F.col("found")).select("address")
    result = StructType([StructField("lng", DoubleType()), StructField("lat", DoubleType()),
                         StructField("province", StringType()), StructField("city", StringType()),
                         StructField("district", StringType())])
    asked = apply_provider(misses, make_provider, "address", result_type=result)
    filled = asked.select("address", F.coalesce("result.lng", F.lit(0.0)).alias("lng"),
                          F.coalesce("result.lat", F.lit(0.0)).alias("lat"), "result.province", "result.city",
                          "result.district", F.col("result").isNotNull().alias("found"))
    return known.where(F.col("found")).unionByName(filled)


def changed_positions(changes: DataFrame, positions: DataFrame) -> DataFrame:
    """Address and company of each changed position from its shard, white space removed.

    Inner join on (shard, id); a null company id becomes 0; blank addresses are dropped.
    """
    rows = positions.select(F.col("shard"), F.col("id").alias("position_id"), "corporation_id", "address")
    joined = changes.join(rows, ["shard", "position_id"], "inner")
    out = joined.select("topic", "partition", "offset", "arrival_ts", "position_id", "shard",
                        F.coalesce(F.col("corporation_id"), F.lit(0).cast("bigint")).alias("corporation_id"),
                        strip_white_space(F.col("address")).alias("address"))
    return out.where(F.col("address").isNotNull() & (F.col("address") != F.lit("")))


def blank_address_rejects(changes: DataFrame, positions: DataFrame) -> DataFrame:
    """Change events that cannot be enriched: an id unknown in its shard, or a blank address."""
    rows = positions.select(F.col("shard"), F.col("id").alias("position_id"), "address", F.lit(True).alias("_known"))
    tagged = changes.join(rows, ["shard", "position_id"], "left")
    cleaned = F.coalesce(strip_white_space(F.col("address")), F.lit(""))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_id"))
              .when(cleaned == F.lit(""), F.lit("blank_address")))
    return (tagged.select("topic", "partition", "offset", "shard", "position_id", reason.alias("reject_reason"))
            .where(F.col("reject_reason").isNotNull()))


def dictionary_by_name(book: DataFrame) -> DataFrame:
    """One dictionary row per exact name; a name under several ids takes the highest id."""
    return latest_per_key(book.select("name", "id", "region_id"), ["name"], ["id"])


def match_addresses(addresses: DataFrame, book: DataFrame, areas: DataFrame) -> DataFrame:
    """Known addresses with id, region and region level; new ones with nulls."""
    names = dictionary_by_name(book).select(F.col("name").alias("address"), F.col("id").alias("address_id"),
                                            "region_id")
    levels = broadcast_if_small(areas.select(F.col("id").alias("region_id"), F.col("level").alias("region_level")))
    out = addresses.select("address").distinct().join(names, "address", "left").join(levels, "region_id", "left")
    return out.select("address", F.col("address_id").isNotNull().alias("known"), "address_id", "region_id",
                      F.when(F.col("address_id").isNotNull(), F.col("region_level")).alias("region_level"))


def resolve_city(book: DataFrame, areas: DataFrame) -> DataFrame:
    """City of each dictionary address: the region at level 2, its parent at level 3, else 0."""
    regions = broadcast_if_small(areas.select(F.col("id").alias("region_id"), "level", "parent_id"))
    joined = book.select(F.col("id").alias("address_id"), "region_id").join(regions, "region_id", "left")
    city = (F.when(F.col("level") == 2, F.col("region_id")).when(F.col("level") == 3, F.col("parent_id"))
            .otherwise(F.lit(0)))
    return joined.select("address_id", "region_id", city.cast("int").alias("city_id"))


def gazetteer_points(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer row per address: the least by (province, city, district, lng, lat)."""
    best = gazetteer.groupBy("address").agg(F.min(F.struct("province", "city", "district", "lng", "lat")).alias("_g"))
    return best.select("address", "_g.lng", "_g.lat", "_g.province", "_g.city", "_g.district")


def geocode(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates and region names for addresses; no match gives (0, 0), null names and found false."""
    points = gazetteer_points(gazetteer).withColumn("found", F.lit(True))
    out = addresses.select("address").distinct().join(points, "address", "left")
    return out.select("address", F.coalesce("lng", F.lit(0.0)).alias("lng"), F.coalesce("lat", F.lit(0.0)).alias("lat"),
                      "province", "city", "district", F.coalesce("found", F.lit(False)).alias("found"))


def _clean_region_name(c: Column) -> Column:
    return F.translate(c, REGION_SUFFIXES, "")


def _region_prefixes(areas: DataFrame, level: int) -> DataFrame:
    """Every non-empty prefix of each current region name at ``level``, for prefix equi-joins."""
    cur = areas.where((F.col("id") > CURRENT_REGION_MIN_ID) & (F.col("level") == level))
    lengths = F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))
    return cur.select("id", "parent_id", F.explode(F.transform(lengths, lambda n: F.substring("name", 1, n)))
                      .alias("prefix"))


def match_region(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Province, then city within it, then district within that, by name prefix; highest id wins."""
    base = places.select("province", "city", "district").distinct().select(
        "province", "city", "district", _clean_region_name(F.col("province")).alias("_p"),
        _clean_region_name(F.col("city")).alias("_c"), _clean_region_name(F.col("district")).alias("_d"))
    keys = ["province", "city", "district"]

    def step(df, level, name_col, parent_col, out_col):
        cand = broadcast_if_small(_region_prefixes(areas, level))
        cond = (F.col(name_col) == F.col("prefix")) & (F.col(name_col) != F.lit(""))
        if parent_col is not None:
            cond = cond & (F.col(parent_col) == F.col("parent_id"))
        hits = df.join(cand, cond, "inner").groupBy(*keys).agg(F.max("id").alias(out_col))
        return join_null_safe(df, hits, keys)

    p = step(base, 1, "_p", None, "_pid")
    c = step(p, 2, "_c", "_pid", "_cid")
    d = step(c, 3, "_d", "_cid", "_did")
    region = F.coalesce("_did", "_cid", "_pid", F.lit(0))
    level = (F.when(F.col("_did").isNotNull(), 3).when(F.col("_cid").isNotNull(), 2)
             .when(F.col("_pid").isNotNull(), 1).otherwise(0))
    return d.select(*keys, region.cast("int").alias("region_id"), level.alias("matched_level"))


def nearby(points: DataFrame, stations: DataFrame, radius_m: int = RADIUS_M, k: int = MAX_STATIONS) -> DataFrame:
    """Up to ``k`` nearest stations within ``radius_m`` of each point, ranked by distance then station id.

    Stations sit in latitude bands of ``radius`` height whose longitude
    width grows with latitude; each point probes the 3 x 3 neighbouring
    cells, so only nearby pairs are ever formed.
    """
    deg = (radius_m + 0.5) / METRES_PER_DEGREE * 1.0001  # distances are rounded to whole metres
    st = stations.select("station_id", F.col("name").alias("station_name"), F.col("lng").alias("s_lng"),
                         F.col("lat").alias("s_lat"))
    st = st.withColumn("_band", lat_cell(F.col("s_lat"), deg))
    st = st.withColumn("_cell", lng_cell(F.col("s_lng"), lng_cell_deg(F.col("_band"), deg)))
    pts = points.select("address", "lng", "lat").distinct()
    probes = (pts.withColumn("_band", F.explode(F.sequence(lat_cell(F.col("lat"), deg) - 1,
                                                           lat_cell(F.col("lat"), deg) + 1)))
              .withColumn("_mid", lng_cell(F.col("lng"), lng_cell_deg(F.col("_band"), deg)))
              .withColumn("_cell", F.explode(F.sequence(F.col("_mid") - 1, F.col("_mid") + 1))).drop("_mid"))
    pairs = probes.join(st, ["_band", "_cell"], "inner")
    dist = F.floor(haversine_m(F.col("lng"), F.col("lat"), F.col("s_lng"), F.col("s_lat")) + 0.5).cast("int")
    close = pairs.withColumn("distance", dist).where(F.col("distance") <= radius_m).drop("_band", "_cell")
    ranked = top_k_per_group(close, ["address", "lng", "lat"], [F.col("distance"), F.col("station_id")], k)
    return ranked.select("address", "lng", "lat", "station_id", "station_name", "s_lng", "s_lat", "distance",
                         F.col("rank").cast("int").alias("rank"))


def resolve_lines(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per station and non-empty line name, with the city's line id (lowest when several)."""
    pieces = stations.select("station_id", "city_id", F.posexplode(
        F.filter(F.split(F.col("lines"), ";"), lambda x: x != F.lit(""))).alias("line_pos", "line_name"))
    ids = aliases.groupBy(F.col("name").alias("line_name"), "city_id").agg(F.min("metro_id").alias("metro_id"))
    out = pieces.join(broadcast_if_small(ids), ["line_name", "city_id"], "left")
    return out.select("station_id", F.col("line_pos").cast("int").alias("line_pos"), "line_name", "city_id",
                      "metro_id")


def line_positions(positions: DataFrame, near: DataFrame, lines: DataFrame) -> DataFrame:
    """The positions (position_id, address) along each metro line, with the line's nearest station and how many are near.

    Lines are matched once per address, then handed to all positions there.
    """
    known = lines.where(F.col("metro_id").isNotNull()).select("station_id", "metro_id").distinct()
    nearest = F.min(F.struct("distance", "station_id")).alias("_near")
    reach = (near.join(broadcast_if_small(known), "station_id").groupBy("address", "metro_id")
             .agg(nearest, F.count_distinct("station_id").alias("stations")))
    return positions.join(reach, "address").select("metro_id", "position_id", "_near.station_id", "_near.distance", "stations")


def unmatched_lines(lines: DataFrame) -> DataFrame:
    """Line names with no id, for review: name, station and city."""
    return lines.where(F.col("metro_id").isNull()).select(F.col("line_name").alias("name"),
                                                          F.col("station_id").alias("traffic_id"), "city_id")


def upsert(current: DataFrame, updates: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Insert or update by key: the row with the greatest ``order`` wins; re-applying changes nothing."""
    both = current.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(both, key, order)


def position_address_updates(changed: DataFrame, matched: DataFrame, keep_order: bool = False) -> DataFrame:
    """Latest known-address change per position: (position_id, address_id, corporation_id).

    With ``keep_order`` the event order ``_order`` is kept, so later upserts
    of snapshots still let the latest event win.
    """
    known = matched.where(F.col("known")).select("address", "address_id")
    rows = changed.join(known, "address", "inner").select(
        "position_id", "address_id", "corporation_id", F.struct("arrival_ts", "partition", "offset").alias("_order"))
    latest = latest_per_key(rows, ["position_id"], ["_order"])
    cols = ["position_id", "address_id", "corporation_id"] + (["_order"] if keep_order else [])
    return latest.select(*cols)


def extend_dictionary(book: DataFrame, geocoded: DataFrame, regions: DataFrame) -> DataFrame:
    """Existing rows plus newly found addresses with fresh ids and their matched region.

    New ids continue after the highest existing id in address order, so they
    never collide and are the same on every run; names already present are
    not added again.
    """
    found = geocoded.where(F.col("found")).join(book.select(F.col("name").alias("address")), "address", "left_anti")
    with_region = join_null_safe(found, regions, ["province", "city", "district"]).select(
        "address", F.coalesce("region_id", F.lit(0)).cast("int").alias("region_id"))
    top = book.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).first()["_max"]
    numbered = positions_in_groups(with_region, [], ["address"])
    new = numbered.select(
        (F.lit(int(top)) + 1 + F.col("_pos")).cast("bigint").alias("id"), F.col("address").alias("name"),
        "region_id", F.lit(True).alias("is_new"))
    old = book.select("id", "name", "region_id", F.lit(False).alias("is_new"))
    return old.unionByName(new)


def link_positions(changed: DataFrame, matched: DataFrame, grown: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest event of each position with its address in the ``grown`` dictionary, and the positions without one."""
    latest = latest_per_key(changed.select("position_id", "corporation_id", "address", "arrival_ts", "partition",
                                           "offset"), ["position_id"], ["arrival_ts", "partition", "offset"])
    known = matched.where("known").select("address", "address_id", "region_id", F.lit(False).alias("is_new"))
    added = grown.where("is_new").select(F.col("name").alias("address"), F.col("id").alias("address_id"), "region_id",
                                         "is_new")
    linked = latest.join(known.unionByName(added), "address", "left").select(
        "position_id", "corporation_id", "address", "address_id", F.col("region_id").cast("int").alias("region_id"),
        "is_new")
    return (linked.where(F.col("address_id").isNotNull()),
            linked.where(F.col("address_id").isNull()).select("position_id", "corporation_id", "address"))


def transit_documents(changed: DataFrame, matched: DataFrame, gazetteer: DataFrame, regions: DataFrame,
                      stations_near: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per changed position (latest event) with region, point, stations and lines."""
    latest = latest_per_key(changed.select("position_id", "corporation_id", "address", "arrival_ts", "partition",
                                           "offset"), ["position_id"], ["arrival_ts", "partition", "offset"])
    points = gazetteer_points(gazetteer)
    geo = join_null_safe(points, regions, ["province", "city", "district"]).select(
        "address", "lng", "lat", F.col("region_id").alias("_geo_region"))
    info = (lines.where(F.col("metro_id").isNotNull())
            .groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("line_pos", F.col("station_id").alias("tid"),
                                                                             "metro_id"))).alias("_l"))
            .select("station_id", F.transform("_l", lambda x: F.struct(x["tid"].alias("tid"),
                                                                       x["metro_id"].alias("metro_id")))
                    .alias("traffic_info")))
    near = stations_near.join(info, "station_id", "left")
    item = F.struct(F.col("distance"), F.col("station_id"),
                    F.struct(F.col("station_name"), F.col("s_lng"), F.col("s_lat"),
                             F.lit(1).alias("transportation"), F.col("distance"),
                             F.coalesce(F.col("traffic_info"),
                                        F.array().cast("array<struct<tid:int,metro_id:int>>")).alias("traffic_info"))
                    .alias("doc"))
    per_point = near.groupBy("address", "lng", "lat").agg(F.sort_array(F.collect_list(item)).alias("_t")).select(
        "address", "lng", "lat", F.transform("_t", lambda x: x["doc"]).alias("traffic"))
    known = matched.select("address", "known", F.col("region_id").alias("_dict_region"))
    doc = (latest.join(known, "address", "left").join(geo, "address", "left")
           .join(per_point, ["address", "lng", "lat"], "left"))
    traffic = F.coalesce(F.col("traffic"), F.array().cast(
        "array<struct<station_name:string,s_lng:double,s_lat:double,transportation:int,distance:int,"
        "traffic_info:array<struct<tid:int,metro_id:int>>>>"))
    region = F.when(F.coalesce(F.col("known"), F.lit(False)), F.col("_dict_region")).otherwise(
        F.coalesce(F.col("_geo_region"), F.lit(0)))
    return doc.select(
        "position_id", "corporation_id", "address", region.cast("int").alias("region_id"),
        F.coalesce("lng", F.lit(0.0)).alias("address_lng"), F.coalesce("lat", F.lit(0.0)).alias("address_lat"),
        F.when(F.exists(traffic, lambda x: x["distance"] <= RADIUS_M), 1).otherwise(0).alias("traffic_convenient"),
        traffic.alias("traffic"))


def shard_assignment(ids: DataFrame) -> DataFrame:
    """Range rule ``floor(id / 5,000,000)`` and banded rule ``id mod 8`` (+8 above 40M, +16 above 80M)."""
    i = F.col("id")
    band = F.when(i > 80_000_000, 16).when(i > 40_000_000, 8).otherwise(0)
    return ids.select("id", F.floor(i / 5_000_000).cast("bigint").alias("range_shard"),
                      (F.pmod(i, F.lit(8)) + band).cast("int").alias("banded_shard"))
