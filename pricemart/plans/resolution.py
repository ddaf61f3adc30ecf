"""Entity resolution for brands and stations.

Brands: station brands are matched to registry brands by a similarity
learned from the brand texts themselves. Texts are normalised (case,
punctuation, spacing) and cut into character trigrams; each trigram is
weighted by its inverse document frequency over all observed brand and
registry texts (rare trigrams say more than common ones), and a brand
takes the registry entry with the highest cosine similarity of these
weighted trigram vectors, when it reaches a threshold. Sparse dot products
are computed by joining on shared trigrams, so only pairs that share a
trigram are ever compared.

Stations: listings of every station load and every landed station payload
are linked when they share a station id, or share a code and either the
same normalised address or a position within the same small grid cell.
Each link rule groups listings and joins every member to the group's
smallest listing, so a group of n listings yields n links, never n
squared. Connected components of the links (iterative minimum-label
propagation, with lineage cut by checkpoints) are the physical stations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions import parse_decimal, trim_spaces
from pricemart.operators.components import connected_components
from pricemart.operators.joins import checked_broadcast

# Smallest cosine similarity accepted as a brand match.
BRAND_MATCH_THRESHOLD = 0.5

# Size of the character shingles compared between brand texts.
SHINGLE = 3


def normalize_text(c) -> F.Column:
    """Lower case, punctuation to spaces, single inner spaces, no outer spaces."""
    lowered = F.lower(F.col(c) if isinstance(c, str) else c)
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


# Words of the trade, which many unrelated brands share.
TRADE_WORDS = ("energy", "fuel", "fuels", "gas", "oil", "petrol", "petroleum", "service", "station", "stations", "company", "co", "ltd", "limited", "pty")


def distinctive_text(norm) -> F.Column:
    """A normalised brand text without words of the trade, unless it has no others."""
    words = F.split(norm, " ")
    rest = F.array_join(F.filter(words, lambda w: ~w.isin(*TRADE_WORDS)), " ")
    return F.when(rest != "", rest).otherwise(norm)


def _shingles(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, trigram, count) for the padded text of each id."""
    padded = F.concat(F.lit("  "), F.col(text_col), F.lit("  "))
    n = F.length(padded) - SHINGLE + 1
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(padded, i, SHINGLE))
    return (
        df.select(id_col, F.explode(grams).alias("gram"))
        .groupBy(id_col, "gram")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def brand_matches(staged_loads: DataFrame, registry: DataFrame, threshold: float = BRAND_MATCH_THRESHOLD) -> DataFrame:
    """Each distinct station brand text with its best registry match by learned similarity.

    Columns: ``brand``, ``station_count`` (distinct codes carrying it),
    ``matched_brand``, ``abn``, ``entity_name``, ``similarity`` and
    ``match_method`` (``EXACT`` when the normalised texts are equal,
    ``SIMILAR`` above the threshold, ``NO_MATCH`` otherwise).
    """
    brands = (
        staged_loads.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count_distinct("station_code").alias("station_count"))
        .withColumn("_norm", normalize_text("brand"))
    )
    reg = registry.select(
        F.col("brand").alias("matched_brand"), "abn", "entity_name", normalize_text("brand").alias("_rnorm")
    )
    b_grams = _shingles(brands.select(F.col("brand").alias("_id"), distinctive_text(F.col("_norm")).alias("_t")), "_id", "_t")
    r_grams = _shingles(reg.select(F.col("matched_brand").alias("_id"), distinctive_text(F.col("_rnorm")).alias("_t")), "_id", "_t")
    # Inverse document frequency of each trigram over both vocabularies.
    docs = b_grams.select("_id").distinct().count() + r_grams.select("_id").distinct().count()
    df_counts = (
        b_grams.select("gram", "_id")
        .unionByName(r_grams.select("gram", "_id"))
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("_df"))
        .withColumn("idf", F.log(F.lit(float(docs + 1)) / (F.col("_df") + 1)) + 1)
    )

    def weighted(g: DataFrame) -> DataFrame:
        w = g.join(df_counts.select("gram", "idf"), "gram").withColumn("w", F.col("tf") * F.col("idf"))
        norms = w.groupBy("_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm2"))
        return w.join(norms, "_id").withColumn("w", F.col("w") / F.col("_norm2")).select("_id", "gram", "w")

    bw = weighted(b_grams).withColumnRenamed("_id", "brand").withColumnRenamed("w", "_bw")
    rw = checked_broadcast(weighted(r_grams).withColumnRenamed("_id", "matched_brand").withColumnRenamed("w", "_rw"))
    sims = bw.join(rw, "gram").groupBy("brand", "matched_brand").agg(F.sum(F.col("_bw") * F.col("_rw")).alias("similarity"))
    best = sims.groupBy("brand").agg(F.max(F.struct("similarity", "matched_brand")).alias("_best"))
    out = brands.join(best, "brand", "left").select(
        "brand",
        "station_count",
        "_norm",
        F.col("_best.matched_brand").alias("_cand"),
        F.round(F.col("_best.similarity"), 6).alias("similarity"),
    )
    out = out.join(checked_broadcast(reg), F.col("_cand") == F.col("matched_brand"), "left")
    method = (
        F.when(F.col("_norm") == F.col("_rnorm"), F.lit("EXACT"))
        .when(F.col("similarity") >= threshold, F.lit("SIMILAR"))
        .otherwise(F.lit("NO_MATCH"))
    )
    matched = method != "NO_MATCH"
    return out.select(
        "brand",
        "station_count",
        F.when(matched, F.col("matched_brand")).alias("matched_brand"),
        F.when(matched, F.col("abn")).alias("abn"),
        F.when(matched, F.col("entity_name")).alias("entity_name"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        method.alias("match_method"),
    )


# Grid cell (degrees) within which two listings of one code are one place.
SAME_PLACE_DEGREES = 0.002


def station_listings(station_loads: DataFrame, flat_payload_stations: DataFrame) -> DataFrame:
    """Distinct listings of stations across loads and payloads, with first and last sighting."""
    loads = station_loads.select(
        F.lit("station_load").alias("source"), F.col("loaded_at").alias("seen_at"), *_listing_cols()
    )
    payloads = flat_payload_stations.select(
        F.lit("payload").alias("source"), F.col("fetched_at").alias("seen_at"), *_listing_cols()
    )
    listings = loads.unionByName(payloads)
    keys = ["station_id", "station_code", "station_name", "address", "latitude", "longitude"]
    return listings.groupBy(*keys).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    ).withColumn("listing_id", F.xxhash64(*[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]))


def _listing_cols() -> list:
    return [
        trim_spaces("stationid").alias("station_id"),
        trim_spaces("code").alias("station_code"),
        trim_spaces("name").alias("station_name"),
        trim_spaces("address").alias("address"),
        parse_decimal("latitude", 10, 6).alias("latitude"),
        parse_decimal("longitude", 10, 6).alias("longitude"),
    ]


def _star_links(listings: DataFrame, group_cols: list) -> DataFrame:
    """Link every listing of a group to the group's smallest listing id."""
    valid = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in group_cols])
    g = listings.where(valid).select("listing_id", *group_cols)
    hub = g.groupBy(*group_cols).agg(F.min("listing_id").alias("_hub"))
    return g.join(hub, group_cols).select(F.col("listing_id").alias("src"), F.col("_hub").alias("dst"))


def resolve_stations(listings: DataFrame) -> DataFrame:
    """Listings with ``station_uid``: the smallest listing id of their connected component."""
    cells = listings.withColumn("_addr", normalize_text("address")).withColumn(
        "_cell", F.concat_ws(":", F.floor(F.col("latitude") / SAME_PLACE_DEGREES), F.floor(F.col("longitude") / SAME_PLACE_DEGREES))
    ).withColumn(
        "_cell2",
        F.concat_ws(
            ":",
            F.floor(F.col("latitude") / SAME_PLACE_DEGREES + 0.5),
            F.floor(F.col("longitude") / SAME_PLACE_DEGREES + 0.5),
        ),
    )
    links = reduce(
        DataFrame.unionByName,
        [
            _star_links(cells, ["station_id"]),
            _star_links(cells, ["station_code", "_addr"]),
            _star_links(cells.where(F.col("latitude").isNotNull()), ["station_code", "_cell"]),
            _star_links(cells.where(F.col("latitude").isNotNull()), ["station_code", "_cell2"]),
        ],
    )
    found = connected_components(links, "src", "dst").withColumnRenamed("node", "listing_id")
    labels = listings.select("listing_id").join(found, "listing_id", "left")
    labels = labels.select("listing_id", F.coalesce("component", "listing_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("listings_in_station"))
    return (
        listings.join(labels, "listing_id")
        .join(sizes, "label")
        .withColumnRenamed("label", "station_uid")
    )
