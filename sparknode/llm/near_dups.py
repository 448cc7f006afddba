"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Every text becomes a set of hashed word shingles, a MinHash signature and
   band keys.  Texts with equal sets are one class from here on.
2. Classes that share a band key are candidates.  Instead of all pairs in a
   band, each class is compared with the smallest one, its hub.  Classes that
   the hub leaves unconnected are then compared with those of the band that
   could still be similar, given the shingles that each has to itself and short
   marks of all shingles.  The join tests this, so near misses are never listed.
3. Signatures of a pair are compared batch by batch.  The pair is dropped once
   the posterior chance that it reaches the threshold falls below ``MISS``.
4. Survivors are confirmed on their full shingle sets, and links are joined up
   to components.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace, sieve
from sparknode.llm.components import connected_components
from sparknode.llm.shingles import mix, shingle_sets

# At similarity 0.8, a pair shares fewer than SHARED bands with chance 6e-6.  More
# bands with more matches asked for tell close pairs from near misses more sharply.
BANDS, ROWS, SHARED = 72, 6, 5
BATCH = 48            # signature values compared at a time
MISS = 1e-7           # chance at which a pair that reaches the threshold may be dropped
LOW_BITS = 4          # bits of each signature value that the join of left-out classes compares
MEMBERS_PER_TASK_KEY = 512
ROWS_AT_ONCE = 500    # texts whose words and sketches a worker holds at a time

_random = np.random.default_rng(80)
_FACTORS = _random.integers(0, 2 ** 31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2 ** 32, (BANDS * ROWS, 1), dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 2 ** 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def small_batches(batches):
    """The same rows, ``ROWS_AT_ONCE`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a shingle set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        hashed = values[at:at + 1024] * _FACTORS
        hashed += _SHIFTS
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands do not meet."""
    rows = lowest.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def low_bits(lowest: np.ndarray) -> np.ndarray:
    """The last bits of all signature values, packed into 64-bit words."""
    places = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    values = (lowest & np.uint32(2 ** LOW_BITS - 1)).astype(np.uint64).reshape(-1, len(places))
    return (values << places).sum(axis=1, dtype=np.uint64).view(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, set digest, signature (16 bits a value), its last bits and band
    keys per document."""
    def run(batches):
        for batch in small_batches(batches):
            sizes, digests, signatures, lows, bands = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), signatures.append(None), lows.append(None), bands.append([])
                    continue
                lowest = minhash(shingles)
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(lowest.astype("<u2").tobytes())
                lows.append(low_bits(lowest))
                bands.append(band_keys(lowest))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(lows, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "signature", "low", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary, low array<long>, "
             "bands array<long>")


def fewest_of(n: int, chance: float) -> int:
    """The fewest matches of ``n`` values at which they may still match with at
    least this chance: with a flat prior, the posterior after m matches is
    Beta(m + 1, n - m + 1), whose upper tail is a binomial sum."""
    tail, m = 0.0, -1
    while tail < MISS:
        m += 1
        tail += comb(n + 1, m) * chance ** m * (1 - chance) ** (n + 1 - m)
    return m


@lru_cache(maxsize=8)
def fewest_matches(percent: int) -> tuple[int, ...]:
    """After each batch, the fewest equal signature values at which a pair may
    still reach the similarity."""
    return tuple(fewest_of(n, percent / 100) for n in range(BATCH, BANDS * ROWS + 1, BATCH))


def low_bits_allow(left: str, right: str, percent: int):
    """Whether the last bits of two signatures leave the similarity possible.
    Different values agree in them with chance 2 ** -LOW_BITS.  As a column, the
    test can be part of a join, which then never writes the pairs it rules out."""
    ones = sum(1 << at for at in range(0, 64, LOW_BITS))
    ones -= (ones >> 63) << 64
    equal = F.lit(0)
    for word in range(BANDS * ROWS * LOW_BITS // 64):
        differ = F.col(left)[word].bitwiseXOR(F.col(right)[word])
        for shift in (1, 2):
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
        equal = equal + F.bit_count(F.bitwise_not(differ).bitwiseAND(F.lit(ones)))
    similar = percent / 100
    return equal >= fewest_of(BANDS * ROWS, similar + (1 - similar) / 2 ** LOW_BITS)


def plausible(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of two signature matrices survive the sequential comparison."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for step, least in enumerate(fewest_matches(percent)):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    mask = np.zeros(len(left), bool)
    mask[alive] = True
    return mask


def prune(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) whose signatures leave the similarity possible."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2")
                               .reshape(batch.num_rows, -1) for i in (2, 3))
                yield batch.select([0, 1]).filter(pa.array(plausible(left, right, percent)))

    of = sketches.select("doc_id", "signature")
    signed = pairs.join(of.toDF("a", "signature_a"), "a").join(of.toDF("b", "signature_b"), "b")
    return signed.select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long")


def texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``wanted`` with the texts of its doc_id.  There are as many ids as the
    corpus has near-copies, so neither side is broadcast."""
    passes = sieve(wanted, "doc_id")
    return docs.select("doc_id", "text").filter(passes(F.col("doc_id"))) \
        .join(wanted.hint("merge"), "doc_id")


def shingle_marks(wanted: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles, marks) of each wanted document: its shingles, and the different
    16-bit ends of them, which are small enough to go along into a join."""
    def run(batches):
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column(1), shingle_words))
            marks = [np.unique((shingles >> np.uint64(48)).astype(np.uint16)).view(np.int16) for shingles in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array(marks, pa.list_(pa.int16()))], ["doc_id", "shingles", "marks"])

    return texts_of(wanted, docs).select("doc_id", "text").mapInArrow(
        run, "doc_id long, shingles array<long>, marks array<short>")


def own_shingles(sets: DataFrame) -> DataFrame:
    """(doc_id, own): how many shingles of each document no other one of ``sets`` has."""
    return sets.select("doc_id", F.explode("shingles").alias("shingle")) \
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")) \
        .filter("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("own"))


def marks_allow(left: str, right: str, percent: int):
    """Whether the marks of two documents leave the similarity possible.  Shingles that
    both have share a mark, and no more of them fall on one mark than do in either set."""
    def merged(side):
        return F.col(f"{side}.n_shingles") - F.size(f"{side}.marks")

    common = F.size(F.array_intersect(f"{left}.marks", f"{right}.marks")) + F.least(merged(left), merged(right))
    return (100 + percent) * common >= percent * (F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles"))


def confirm(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of pairs (a, b): adds ``near``, whether they
    reach the similarity, and ``apart``, their Jaccard distance.

    Texts are streamed past the text of their hub ``a``.  A hub with many
    partners is repeated under several keys, so they spread over tasks.
    """
    hubs = pairs.groupBy("a").agg(
        F.ceil(F.count("*") / MEMBERS_PER_TASK_KEY).cast("int").alias("parts"))
    members = pairs.join(hubs, "a").select(
        "a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.col("b").alias("doc_id"),
        F.lit(1).alias("role"))
    heads = hubs.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                        F.col("a").alias("doc_id"), F.lit(0).alias("role"))
    texts = texts_of(members.unionByName(heads), docs) \
        .select("a", "doc_id", "role", "text", "part") \
        .repartition("a", "part").sortWithinPartitions("a", "part", "role")

    def run(batches):
        hub = None
        for batch in small_batches(batches):
            near, apart = [], []
            for role, own in zip(batch.column(2).to_pylist(),
                                 shingle_sets(batch.column(3), shingle_words)):
                if not role:
                    hub = own
                common = len(np.intersect1d(own, hub, assume_unique=True))
                total = len(own) + len(hub) - common
                near.append(100 * common >= percent * total)
                apart.append(1 - common / total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(near, pa.bool_()), pa.array(apart, pa.float64())],
                ["a", "b", "near", "apart"]).filter(pa.array(np.array(batch.column(2)) == 1))

    return texts.mapInArrow(run, "a long, b long, near boolean, apart double")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept (doc_id = component_id), one row per input row.  Texts without words,
    and null texts, are alone.  A row with a null doc_id is grouped only with
    equal texts, and named after itself if it has none.  Extra columns are
    ignored.  Rows that repeat a doc_id are one document with several texts.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    sketches = space.save(sketch(docs, shingle_words), "sketches")
    ids = sketches.select("doc_id", "digest", "n_shingles")
    classes = ids.filter("digest is not null").groupBy("digest") \
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    first = space.save(ids.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("class_id")), "classes")
    copies = space.save(first.filter("doc_id != class_id").select("doc_id"), "copies")

    # A copy has the bands of its class, and is left out once they are matched.
    keys = sketches.filter("doc_id is not null").select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")) \
        .filter("hub != top").select("band", "hub")
    crowded = space.save(keys.join(shared, "band").join(copies, "doc_id", "left_anti"), "bands")
    stars = crowded.filter("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))

    def verify(pairs, name):
        likely = space.save(prune(pairs.distinct(), sketches, percent), f"{name}-likely")
        return space.save(confirm(likely, docs, shingle_words, percent), f"{name}-compared")

    by_hub = verify(stars, "hub")
    links = by_hub.filter("near").select("a", "b")
    joined = connected_components(links, space, "joined-by-hubs")

    # What a hub did not connect may still be linked to others of its band.
    def named(df, node, out):
        labels = joined.select(F.col("node").alias(node), F.col("component").alias("_c"))
        return df.join(labels, node, "left").withColumn(out, F.coalesce("_c", node)).drop("_c")

    members = named(named(crowded, "doc_id", "component"), "hub", "hub_component") \
        .join(by_hub.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), "apart"),
              ["hub", "doc_id"], "left")
    members = space.save(members, "members")
    open_bands = members.join(
        members.filter("component != hub_component").select("band").distinct(), "band", "left_semi")
    # one row a document, until the bands are compared
    packed = space.save(open_bands.groupBy("doc_id").agg(F.collect_list(F.struct(
        "band", "hub", "component", "hub_component", "apart")).alias("places")), "open")
    sets = space.save(shingle_marks(packed.select("doc_id"), docs, shingle_words), "open-sets")
    # Two sets have at most the shingles in common that neither has to itself.
    sizes = sets.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"), "marks") \
        .join(own_shingles(sets), "doc_id", "left").fillna(0, ["own"]) \
        .join(sketches.select("doc_id", "n_shingles", "low", "bands"), ["doc_id", "n_shingles"]) \
        .filter(100 * (F.col("n_shingles") - F.col("own")) >= percent * F.col("n_shingles"))
    sizes = space.save(packed.join(sizes, "doc_id"), "sizes")
    y = sizes.withColumn("place", F.explode("places")).select("place.*", *[c for c in sizes.columns if c != "places"])
    x = y.filter("component != hub_component").alias("x")
    y = y.alias("y")
    # Jaccard distance is a metric, so similar sets are about as far from their hub.
    common = F.least(F.col("x.n_shingles") - F.col("x.own"), F.col("y.n_shingles") - F.col("y.own"))
    both = F.array_intersect("x.bands", "y.bands")
    rest = x.join(y, (F.col("x.band") == F.col("y.band"))
                  & (F.col("x.component") != F.col("y.component"))
                  & (F.col("y.doc_id") != F.col("y.hub"))
                  & ((F.col("y.component") == F.col("y.hub_component"))
                     | (F.col("x.doc_id") < F.col("y.doc_id")))
                  & (100 * common >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles") - common))
                  & F.coalesce(F.abs(F.col("x.apart") - F.col("y.apart")) <= 1 - percent / 100 + 1e-9, F.lit(True))
                  & low_bits_allow("x.low", "y.low", percent)
                  # a pair is met once, in the first band that it shares
                  & (F.get(both, F.lit(0)) == F.col("x.band")) & (F.size(both) >= SHARED)
                  & marks_allow("x", "y", percent)) \
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    links = links.union(verify(rest, "rest").filter("near").select("a", "b"))
    groups = connected_components(links, space, "groups")
    return first.join(groups.toDF("class_id", "component"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
