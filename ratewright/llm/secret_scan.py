"""Find secrets in texts, linking the parts of credentials that are weak on their own.

Some strings are secrets wherever they stand: values assigned to a name such as
``password`` or ``token``, access key ids, long hexadecimal strings. Others only
look like one: a short value after ``pass`` or ``key``, a random-looking word.
Such a weak candidate is reported only if the text around it also holds who it is
for (a user name, a client or access key id) and where it is used (an address or
host name); then all three parts are reported.

Everything is DataFrame functions. Positions are counted in code points, the end
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.texts import join_small, packed, whole_text

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""

# Secrets on their own. The second number is the capturing group whose length counts, the third its least length.
SURE_KINDS = {
    "assign": (rf"(?i)(password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 0),
    "hex": (r"[0-9a-f]{24,}", 0, 0),
}
# Where a name begins: at a word, or after the underscore of a prefix as in ``DB_USER``.
_NAME = r"(?i)(?:\b|(?<=_))"

# Parts of a credential that mean nothing alone.
WEAK_KINDS = {
    "weak_secret": rf"{_NAME}(?:pass|pwd|(?:secret_?)?(?:access_?)?key|auth|credentials?){_VALUE}[^\s\"',;]{{4,}}",
    "identifier": rf"{_NAME}(?:user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id){_VALUE}[\w.@+-]{{2,}}",
    "endpoint": rf"(?i)\b(?:https?|ftp|jdbc:\w+|postgres|mysql|mongodb)://[^\s\"'<>]{{3,}}|(?:\b|(?<=_))(?:host|endpoint|server){_VALUE}[\w.:-]{{3,}}",
}
REACH = 300
# Matches handled at once in a text.
BLOCK = 512
SPAN = "struct<start:int,order:int,kind:string,end:int>"


def _spans(text: Column, kind: str, order: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost, non-overlapping matches as an array of ``SPAN``, from the lengths of matches and of what lies between."""
    found = F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.regexp_count(text, F.lit(pattern))),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("match")),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + m["size"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"))
        long_enough = F.length(F.regexp_extract(m["match"], pattern, group)) >= least
        spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def in_block(at: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), step)

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    listed = _by_blocks(found, start, in_block, lambda states: F.flatten(F.transform(states, lambda x: x["spans"])))
    return F.when(text.rlike(pattern), listed).otherwise(none)


def _by_blocks(items: Column, start: Column, in_block: Callable, finish: Callable) -> Column:
    """Go through a long array block by block, handing on how far the text has been read (``at``).

    Adding to an array copies it, so a text with very many matches would take
    time with the square of their number if they went into one array one by one.
    ``items`` is not empty.
    """

    def run(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
        return F.aggregate(
            blocks,
            F.array(start),
            lambda states, block: F.concat(states, F.array(in_block(F.element_at(states, -1)["at"], block))),
            finish,
        )

    return _given(items, run)


def _given(value: Column, use: Callable) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _linked(parts: DataFrame) -> DataFrame:
    """``row_key, linked``: weak secrets with the nearest identifier and endpoint within ``REACH``, and those two.

    An interval join: every part is listed under all stretches of ``REACH``
    characters it touches, weak secrets widened by ``REACH`` to both sides, so each
    is compared with the few around it only, however long they are.
    """

    def stretches(margin: int) -> Column:
        first, last = F.col("part.start") - margin, F.col("part.end") + margin
        return F.explode(F.sequence(F.floor(first / REACH), F.floor(last / REACH))).alias("stretch")

    weak = parts.where(F.col("part.kind") == "weak_secret").select("row_key", "part", stretches(REACH))
    others = parts.where(F.col("part.kind") != "weak_secret").select("row_key", F.col("part").alias("other"), stretches(0))
    apart = F.greatest(F.col("other.start") - F.col("part.end"), F.col("part.start") - F.col("other.end"), F.lit(0))
    near = weak.join(others, ["row_key", "stretch"]).withColumn("apart", apart).where(F.col("apart") <= REACH)
    nearest = [
        F.min(F.when(F.col("other.kind") == k, F.struct("apart", "other"))).alias(k) for k in ("identifier", "endpoint")
    ]
    return (
        near.groupBy("row_key", "part")
        .agg(*nearest)
        .where(F.col("identifier").isNotNull() & F.col("endpoint").isNotNull())
        .select("row_key", F.explode(F.array("part", "identifier.other", "endpoint.other")).alias("part"))
        .groupBy("row_key")
        .agg(F.collect_set("part").alias("linked"))
    )


def with_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, text, document, sure_spans, linked_spans`` for every row of ``docs``.

    Spans are arrays of ``start, order, kind, end``; ``document`` holds the row's
    own columns. A null text counts as empty and has no spans. Rows that repeat
    get the same spans.
    """
    docs = packed(docs, "doc_id", "text")
    text = whole_text()
    sure = [_spans(text, kind, i, *rule) for i, (kind, rule) in enumerate(SURE_KINDS.items())]
    weak = {k: (len(SURE_KINDS) + i, p) for i, (k, p) in enumerate(WEAK_KINDS.items())}
    row_key = F.struct(F.col("doc_id"), F.xxhash64(text))
    # An access key id says who a secret is for, also without a name before it.
    found_weak = [_spans(F.col("text"), k, i, p) for k, (i, p) in weak.items()]
    found_weak.append(_spans(F.col("text"), "identifier", weak["identifier"][0], SURE_KINDS["access"][0]))
    complete = docs.where(text.rlike(WEAK_KINDS["weak_secret"]) & text.rlike(WEAK_KINDS["endpoint"]))
    parts = (
        complete.select(row_key.alias("row_key"), whole_text().alias("text"))
        .distinct()
        .select("row_key", F.explode(F.concat(*found_weak)).alias("part"))
    )
    linked = _linked(parts)
    found = docs.select("*", row_key.alias("row_key"), F.array_sort(F.concat(*sure)).alias("sure_spans"))
    none = F.array().cast(f"array<{SPAN}>")
    return (
        join_small(found, linked, "row_key", "left")
        .withColumn("linked_spans", F.array_sort(F.coalesce("linked", none)))
        .drop("row_key", "linked")
    )


def list_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Linked user names and addresses stay, as do texts without secrets and all other columns.
    """
    weak = F.filter("linked_spans", lambda s: s["kind"] == "weak_secret")
    spans = F.array_sort(F.concat("sure_spans", weak))

    def in_block(at: Column, block: Column) -> Column:
        """What the block leaves of the text from ``at`` to its last span."""
        end = F.greatest(at, F.array_max(F.transform(block, lambda x: x["end"])))
        part = F.struct(at.alias("from"), F.substring(F.col("text"), at + 1, end - at).alias("text"))

        def cut(part: Column) -> Column:
            def step(state: Column, x: Column) -> Column:
                gap = F.substring(part["text"], state["at"] - part["from"] + 1, x["start"] - state["at"])
                # A span that overlaps the one before only extends what is left out.
                text = F.when(x["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
                return F.struct(F.greatest(state["at"], x["end"]).alias("at"), text.alias("text"))

            return F.aggregate(block, F.struct(part["from"].alias("at"), F.lit("").alias("text")), step)

        return _given(part, cut)

    def finish(states: Column) -> Column:
        rest = F.substring(F.col("text"), F.element_at(states, -1)["at"] + 1, F.length("text"))
        return F.concat(F.array_join(F.transform(states, lambda x: x["text"]), ""), rest)

    rest = _by_blocks(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), in_block, finish)
    clean = F.when(F.size(spans) > 0, rest).otherwise(F.col("text"))
    return with_secrets(docs).select(F.col("document").withField("text", clean).alias("document")).select("document.*")
