"""Secret scans: credentials found by their form or by the entropy of their characters.

Form finds assignments to names like ``password``, access key ids and long hex
strings.  Entropy finds other keys: a window slides over each long run of one
character class, and its Shannon entropy is kept up to date from the counts of
the character that enters and the one that leaves.  Runs that are known to be
harmless are passed over.  All work is done by built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"

#: Characters in the sliding window.
WINDOW = 24
#: Character class: long runs of it, and the entropy in bits per character from which a window counts.
#: Random hex digits have about 3.4 in such a window and random base64 about 4.3, seldom less than 3.9; words of prose
#: stay below that.
ENTROPY_CLASSES = {
    "entropy_hex": (f"[0-9A-Fa-f]{{{WINDOW},}}", 3.0),
    "entropy_base64": (f"[0-9A-Za-z+/_=-]{{{WINDOW},}}", 3.9),
}
#: Runs that are no secrets: UUIDs, integrity hashes, published example keys, runs of letters or digits only.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    "|^(sha256|sha384|sha512)-|(?i:example|placeholder)|^[A-Za-z_/-]+$|^[0-9]+$"
)

#: All kinds of findings, in the order in which they are listed where they start together.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, *ENTROPY_CLASSES)

#: Matches whose places are found together.
_BLOCK = 256

_SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _located(text: Column, pattern: str) -> Column:
    """All leftmost matches of a pattern: start (code points) and text.

    A match starts where the lengths of all gaps and matches before it end.
    They are added up for blocks of matches, then within each block, since a
    list that grows by one match at a time is copied each time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("size"), m.alias("found"))
    )
    def place(block: Column, at: Column) -> Column:
        """The state after a block: where it ends, and its matches."""
        start = F.struct(at.alias("at"), F.expr("cast(array() as array<struct<start:int,found:string>>)").alias("all"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + pair["gap"]
            match = F.struct(begin.alias("start"), pair["found"].alias("found"))
            return F.struct((begin + pair["size"]).alias("at"), F.array_append(state["all"], match).alias("all"))

        return F.aggregate(block, start, step, lambda state: state["all"])

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, p: n + p["gap"] + p["size"]))
        nothing = F.expr("cast(array(0) as array<int>)")
        starts = F.aggregate(lengths, nothing, lambda all, n: F.array_append(all, F.element_at(all, -1) + n))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), place))

    def in_blocks(pairs: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(pairs), F.lit(_BLOCK)), lambda i: i < F.size(pairs))
        return F.transform(first, lambda i: F.slice(pairs, i + 1, _BLOCK))

    return _once(_once(pairs, in_blocks), placed)


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.cast("int").alias("end")
    )


def _by_form(text: Column, kind: str, pattern: str, kept) -> Column:
    matches = F.filter(_located(text, pattern), lambda m: kept(m["found"]))
    return F.transform(matches, lambda m: _span(kind, m["start"], m["start"] + F.length(m["found"])))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def _dense_part(run: Column, bits: float) -> Column:
    """First and last character (from 0, end exclusive) of the windows of a run with so much entropy; nulls if none has."""
    none = F.lit(None).cast("int")
    state = F.struct(
        F.lit("").alias("window"), F.lit(0.0).alias("weight"), F.lit(0).alias("read"), none.alias("start"), none.alias("end")
    )

    def step(s: Column, char: Column) -> Column:
        full = F.length(s["window"]) == WINDOW
        leaving = F.when(full, _count(s["window"], F.substring(s["window"], 1, 1))).otherwise(0)
        rest = F.when(full, F.substring(s["window"], 2, WINDOW)).otherwise(s["window"])
        there = _count(rest, char)
        weight = s["weight"] - _weight(leaving) + _weight(leaving - 1) - _weight(there) + _weight(there + 1)
        read = s["read"] + 1
        dense = (read >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - weight / WINDOW >= bits)
        return F.struct(
            F.concat(rest, char).alias("window"),
            weight.alias("weight"),
            read.alias("read"),
            F.when(dense & s["start"].isNull(), read - WINDOW).otherwise(s["start"]).alias("start"),
            F.when(dense, read).otherwise(s["end"]).alias("end"),
        )

    return F.aggregate(F.split(run, ""), state, step, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _by_entropy(text: Column, kind: str, pattern: str, bits: float) -> Column:
    runs = F.filter(_located(text, pattern), lambda m: ~m["found"].rlike(ALLOWED))
    parts = F.transform(runs, lambda m: F.struct(m["start"].alias("at"), _dense_part(m["found"], bits).alias("dense")))
    return F.transform(
        F.filter(parts, lambda p: p["dense"]["start"].isNotNull()),
        lambda p: _span(kind, p["at"] + p["dense"]["start"], p["at"] + p["dense"]["end"]),
    )


def find_secrets(text: Column) -> Column:
    """All findings in a text, sorted: array of start, rank (of the kind), kind and end, in code points, end exclusive.

    Null and empty texts have none.  Findings of different kinds may overlap.
    """
    nothing = F.expr(f"cast(array() as array<{_SPAN}>)")
    found = [
        F.when(
            text.rlike("(?i)(password|passwd|secret|token|api_?key)"),
            _by_form(text, "assign", ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 8),
        ),
        F.when(text.contains("AKIA"), _by_form(text, "access", ACCESS_KEY, lambda m: F.length(m) >= 16)),
        F.when(text.rlike("[0-9a-f]{32}"), _by_form(text, "hex", "[0-9a-f]{32,}", lambda m: F.lit(True))),
        *(
            F.when(text.rlike(pattern), _by_entropy(text, kind, pattern, bits))
            for kind, (pattern, bits) in ENTROPY_CLASSES.items()
        ),
    ]
    return F.array_sort(F.concat(*(F.coalesce(f, nothing) for f in found)))


def scan_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``, the findings in each text; an input column of that name is replaced."""
    return documents.withColumn("secrets", find_secrets(F.col("text")))


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every stretch that findings cover replaced by one ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        before = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when((s["start"] >= state["at"]) & (s["end"] > s["start"]), F.array_append(state["parts"], before))
            .otherwise(state["parts"])
            .alias("parts"),
        )

    cleaned = F.aggregate(
        secrets, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(secrets) > 0, cleaned).otherwise(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in their texts masked and ``n_chars`` brought up to date; all rows stay.

    Rows without findings keep every column as it is, null texts included.
    """
    found = documents.select(F.struct("*").alias("document"), find_secrets(F.col("text")).alias("secrets"))
    hit = F.size("secrets") > 0
    text = redact(F.col("document.text"), F.col("secrets"))
    clean = {"text": text, "n_chars": F.when(hit, F.length(text).cast("long")).otherwise(F.col("document.n_chars"))}
    return found.select(*(clean.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document: findings by form (counts and hash of their list), and the list of all findings."""
    scanned = scan_documents(documents.select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return scanned.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
