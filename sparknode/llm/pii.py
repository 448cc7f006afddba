"""Personal data: fixed formats, and terms that give a person away.

Emails, IP addresses, card and phone numbers are found by format.  Other terms
reveal such an entity if they hardly occur without it.  Following C-sanitization,
a term reveals an entity when their pointwise mutual information over the corpus
reaches a share of the entity's own information.  Entities are generalised to
their kind in the sanitised text, and revealing terms are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace, let, sieve

# Possessive quantifiers and the checks in front keep every search linear in
# the text; neither changes what is matched.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){15,}+"  # shorter runs of digits can hold no card number
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TERM = r"\p{L}{3,}+"

COPY_WORDS = 4  # neighbouring terms that near-copies of a text have in common
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _is_ip(v):
    return v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _is_card(v):
    digits = F.regexp_replace(v, "[ -]", "")
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _is_phone(v):
    return F.regexp_count(v, F.lit("[0-9]")).between(8, 15)


FORMATS = (("email", EMAIL, None), ("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone))
PLACEHOLDERS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": ""}


def matches(text, kind: str, pattern: str, valid=None):
    """Spans of the matches of ``pattern`` that ``valid`` accepts.

    The text between matches gives their positions, in characters; splitting
    runs only for texts that have a match.
    """
    def place(hits):
        parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(
            F.length(gap).alias("gap"), F.coalesce(F.length(hit), F.lit(0)).alias("size"), hit.alias("hit")))

        def step(state, part):
            start = state["at"] + part["gap"]
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"),
                            (start + part["size"]).alias("end"), part["hit"].alias("value"))
            good = part["hit"].isNotNull() & (valid(part["hit"]) if valid else F.lit(True))
            return F.struct((start + part["size"]).alias("at"), F.when(
                good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(parts, first, step, lambda state: state["found"])

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(hits, lambda h: F.when(F.size(h) > 0, place(h)).otherwise(F.array().cast(SPANS)))


def format_spans(text):
    """Spans of all fixed formats, by kind and then by start."""
    return F.concat(*[matches(text, *rule) for rule in FORMATS])


def _terms(text):
    """All terms of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _copy_key(terms):
    """The smallest hash over runs of neighbouring terms.  Near-copies of a text
    mostly share it, other texts hardly ever."""
    runs = F.transform(terms, lambda term, i: F.xxhash64(F.slice(terms, i + 1, F.lit(COPY_WORDS))))
    return F.coalesce(F.array_min(runs), F.lit(0).cast("long"))


def revealing_terms(docs: DataFrame, space: Workspace, share: float, least_texts: int) -> DataFrame | None:
    """(text_key, terms): the revealing terms in each text that has any.

    Entities and terms are counted by whole texts.  Near-copies of a text count
    once, however many there are.  A pair must occur in ``least_texts`` texts.
    Returns None if no pair reveals anything.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).filter("text is not null")
    found = texts.select("text_key", "text", format_spans(F.col("text")).alias("spans")) \
        .filter(F.size("spans") > 0)
    near = found.select(
        "text_key", let(_terms(F.col("text")), lambda terms: F.struct(_copy_key(terms).alias("copy"), F.array_distinct(terms).alias(
            "terms"))).alias("t"),
        F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"])))).alias("entities"))
    near = space.save(near.select("text_key", "t.*", "entities").dropDuplicates(["text_key"]), "near")
    sizes = texts.select(_terms(F.col("text")).alias("terms")).select(_copy_key(F.col("terms")).alias("copy"))
    n_texts = sizes.distinct().count()

    # An entity in fewer texts has no pair in enough of them, and one whose texts are
    # mostly copies of each other, with changes here and there, tells nothing either.
    entities = near.select("copy", F.explode("entities").alias("entity")) \
        .groupBy("entity", "copy").agg(F.count("*").alias("n")) \
        .groupBy("entity").agg(F.count("*").alias("n_entity"), F.sum("n").alias("n")) \
        .filter((F.col("n_entity") >= least_texts) & (2 * F.col("n_entity") >= F.col("n"))).drop("n")
    entities = space.save(entities, "entities")
    if entities.isEmpty():
        return None
    known = sieve(entities, "entity")
    pairs = near.select("copy", "terms", F.explode(F.filter("entities", known)).alias("entity")) \
        .join(entities, "entity").select("copy", "entity", "n_entity", F.explode("terms").alias("term")) \
        .groupBy("entity", "n_entity", "term").agg(F.count_distinct("copy").alias("n_both")) \
        .filter(F.col("n_both") >= least_texts)

    # mutual information of entity and term, against the entity's own information
    reveals = F.log2(F.col("n_both") * n_texts / (F.col("n_entity") * F.col("n_term"))) \
        >= share * F.log2(n_texts / F.col("n_entity"))
    # A term that fails on its texts with entities alone fails on all its texts too.
    around = near.select("copy", F.explode("terms").alias("term")).groupBy("term") \
        .agg(F.count_distinct("copy").alias("n_term"))
    pairs = space.save(pairs.join(around, "term").filter(reveals).drop("n_term"), "pairs")
    if pairs.isEmpty():
        return None
    terms = pairs.select("term").distinct()
    passes = sieve(terms, "term")
    held = texts.select("text_key", _terms(F.col("text")).alias("terms")) \
        .select("text_key", "terms", F.array_distinct(F.filter("terms", passes)).alias("own")).filter(F.size("own") > 0) \
        .select("text_key", _copy_key(F.col("terms")).alias("copy"), F.explode("own").alias("term")).distinct()
    held = space.save(held.join(terms, "term"), "held")
    counts = held.groupBy("term").agg(F.count_distinct("copy").alias("n_term"))
    revealing = pairs.join(counts, "term").filter(reveals & (F.col("n_entity") < n_texts)).select("term").distinct()
    return space.save(held.join(revealing, "term").groupBy("text_key")
                      .agg(F.collect_set("term").alias("terms")), "revealing")


def sanitized(text, spans):
    """``text`` with each span replaced by its kind's placeholder; spans that
    overlap count as one, of the first one's kind."""
    def step(state, span):
        placeholder = F.lit("")
        for kind, sign in PLACEHOLDERS.items():
            placeholder = F.when(span["kind"] == kind, F.lit(sign)).otherwise(placeholder)
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, F.concat(
            state["parts"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                                    placeholder))).otherwise(state["parts"]).alias("parts"))

    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(by_start, first, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))))


def find_personal_data(docs: DataFrame, share: float = 0.9, least_texts: int = 3) -> DataFrame:
    """Add ``spans`` and ``sanitized`` to ``docs`` (text and any other columns).

    ``spans`` are (kind, start, end, value), with positions in characters and the
    end exclusive: the fixed formats by kind and start, then revealing terms
    (kind ``term``) outside them.  A term is revealing if its mutual information
    with some entity is at least ``share`` of the entity's own.  A null text has
    no spans and stays null.  Columns named like the new ones are replaced.
    """
    space = Workspace(docs.sparkSession, "personal-data")
    revealing = revealing_terms(docs, space, share, least_texts)
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("spans", format_spans(text))
    if revealing is not None:
        def outside(spans, own):
            return F.filter(own, lambda t: ~F.exists(
                spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))

        rows = rows.withColumn("_key", F.xxhash64("text")) \
            .join(revealing.toDF("_key", "_terms"), "_key", "left")
        own = matches(text, "term", TERM, lambda v: F.array_contains("_terms", F.lower(v)))
        rows = rows.withColumn("spans", F.when(F.col("_terms").isNull(), F.col("spans")).otherwise(
            F.concat("spans", outside(F.col("spans"), own)))).drop("_key", "_terms")
    return rows.withColumn("sanitized", sanitized(F.col("text"), F.col("spans")))
