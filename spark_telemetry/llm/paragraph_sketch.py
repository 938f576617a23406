"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A text is the set of its paragraphs' digests; a paragraph ends at a line break or a
sentence end.  A sketch deals the digests into parts of a few each, more parts for longer
texts.  In its part a digest is added to three cells, and a cell holds the exclusive or of
all digests that fell on it.  A digest's last bits check the others, so a cell with a
single digest shows.

Subtracting two texts' sketches cell by cell leaves what differs, and peeling recovers it:
a cell with a single digest gives it away, which is then taken out of its other cells.  A
part whose own digests can't be peeled is sketched again with more cells, and kept as
plain digests if that fails too.  So every fingerprint gives back all its digests, and any
two can be compared without their texts.  Everything is built from array functions in the
query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_telemetry.llm.sharding import range_number

#: Documents that one task lines up to find each one's successor.
BLOCK_DOCUMENTS = 2_000
#: Digests that a part of a sketch holds at most on average.
PART_PARAGRAPHS = 8
#: Cells in each third of a part, tried in turn; a part of plain digests has 0.
THIRDS = (8, 32)
ROUNDS = 12
#: The last bits of a digest, which check the others.
CHECK = 2**24 - 1
#: First of the bits that name a digest's cell in each third (up to six), and of those that name its part.
CELL_BITS = (24, 30, 36)
PART_BITS = 42


def _check_sql(digest: str) -> str:
    return f"xxhash64(shiftright({digest}, 24)) & {CHECK}L"


def paragraphs(text: Column) -> Column:
    """Distinct digests of a text's paragraphs: 40 bits of a hash and 24 that check them."""
    hashes = F.array_distinct(F.transform(F.split(text, r"(?<=[.!?])[ ]+|\n+"), lambda p: F.xxhash64(p)))
    return F.transform(hashes, lambda h: h.bitwiseAND(F.lit(~CHECK)).bitwiseOR(
        F.xxhash64(F.shiftright(h, 24)).bitwiseAND(F.lit(CHECK))))


def _bound(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for a value that is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _added_sql(digests: str, third: int, before: str = "0L") -> str:
    """Cells after adding ``digests`` to what they held ``before``, which may name the third's first cell and the cell."""
    return "concat(" + ", ".join(
        f"""transform(sequence(0L, {(third - 1) << bits}L, {1 << bits}L), (cell, i) -> aggregate({digests},
            {before.format(first=at * third)}, (sum, x) -> if((x & {(third - 1) << bits}L) = cell, sum ^ x, sum)))"""
        for at, bits in enumerate(CELL_BITS)) + ")"


def _peeled_sql(cells: str, third: int) -> str:
    """The digests that ``cells`` hold; null if peeling leaves some."""
    single = f"array_distinct(filter(s.cells, c -> c != 0 and (c & {CHECK}L) = ({_check_sql('c')})))"
    peeled = f"""if(size(single) = 0, struct(s.cells as cells, s.found as found, false as more),
        struct({_added_sql("single", third, "s.cells[i + {first}]")} as cells, concat(s.found, single) as found, true as more))"""
    return f"""aggregate(sequence(1, {ROUNDS}), struct({cells} as cells, cast(array() as array<bigint>) as found, true as more),
        (s, r) -> if(s.more, {_bound(single, "single", peeled)}, s),
        s -> if(forall(s.cells, c -> c = 0), s.found, null))"""


def _dealt_sql(digests: str, first_bit: str, bits: str) -> str:
    """The digests as an array of arrays, one for each value of ``bits`` bits."""
    return f"""transform(sequence(0L, shiftleft(1L, {bits}) - 1), part -> filter({digests},
        x -> (shiftright(x, {first_bit}) & (shiftleft(1L, {bits}) - 1)) = part))"""


def sketch(digests: str) -> Column:
    """The sketch of a column of paragraph digests: an array of parts with their number of
    cells in a third, of digests, and the cells.

    Digests are dealt into parts in two steps, so that no long text is passed over once for every part."""
    tries = ", ".join(_bound(_added_sql("part", third), "cells", f"""if({_peeled_sql("cells", third)} is not null,
        struct({third} as third, size(part) as n, cells as cells), null)""") for third in THIRDS)
    bits = f"cast(greatest(0, ceil(log2(size({digests}) / {PART_PARAGRAPHS}))) as int)"
    half = "cast(bits / 2 as int)"
    dealt = _bound(bits, "bits", f"""flatten(transform({_dealt_sql(digests, str(PART_BITS), half)},
        some -> {_dealt_sql("some", f"{PART_BITS} + {half}", f"bits - {half}")}))""")
    return F.expr(f"transform({dealt}, part -> coalesce({tries}, struct(0 as third, size(part) as n, part as cells)))")


def _listed_sql(part: str) -> str:
    """All digests of one part."""
    return f"case {part}.third when 0 then {part}.cells " + " ".join(
        f"when {third} then {_peeled_sql(f'{part}.cells', third)}" for third in THIRDS) + " end"


def differing_paragraphs(one: str, two: str) -> Column:
    """Digests of the paragraphs that only one of two sketches holds.

    Parts are subtracted and peeled.  Where that leaves cells, or the sketches are of
    different sizes, both give back all their digests, which are compared one by one."""
    def apart(a, b):
        return f"concat(array_except({a}, {b}), array_except({b}, {a}))"

    third = THIRDS[0]
    subtracted = f"if(p.third = {third} and q.third = {third}, {_peeled_sql('zip_with(p.cells, q.cells, (u, v) -> u ^ v)', third)}, null)"
    listed = _bound(f"struct({_listed_sql('p')} as a, {_listed_sql('q')} as b)", "both", apart("both.a", "both.b"))
    whole = _bound(f"struct(flatten(transform({one}, p -> {_listed_sql('p')})) as a, flatten(transform({two}, p -> {_listed_sql('p')})) as b)",
                   "both", apart("both.a", "both.b"))
    return F.expr(f"if(size({one}) = size({two}), flatten(zip_with({one}, {two}, (p, q) -> coalesce({subtracted}, {listed}))), {whole})")


def likeness(one: str, two: str) -> Column:
    """Share of paragraphs that two columns of sketches have in common, 0 to 1."""
    held = F.aggregate(F.concat(one, two), F.lit(0), lambda n, part: n + part["n"])
    return 1 - F.size(differing_paragraphs(one, two)) / held


def fingerprint(sketch_col: str) -> Column:
    """A sketch as text: parts are parted by spaces; each has its cells in a third, its number
    of digests and its cells in hexadecimal digits, empty ones as nothing."""
    return F.expr(f"""array_join(transform({sketch_col}, p -> concat_ws('-', p.third, p.n,
        array_join(transform(p.cells, c -> if(c = 0, '', lower(hex(c)))), '-'))), ' ')""")


def read_fingerprint(text: str) -> Column:
    """The sketch that :func:`fingerprint` wrote as text."""
    part = """struct(cast(c[0] as int) as third, cast(c[1] as int) as n,
        transform(slice(c, 3, size(c)), h -> if(h = '', 0L, cast(conv(h, 16, -10) as bigint))) as cells)"""
    return F.expr(f"transform(split({text}, ' '), p -> {_bound('split(p, chr(45))', 'c', part)})")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, next_text): every text and that of the next higher id; after the last comes the first.

    Documents are cut into ranges of ids; the first of each range also goes to the
    range before.  Rows that repeat an id follow each other by text; a null id counts
    as the smallest; a null text is empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("at", F.coalesce("id", F.lit(-2**63)))
    count, first = rows.agg(F.count(F.lit(1)), F.min("at")).first()
    ranges = max(1, min(count // BLOCK_DOCUMENTS, 5_000))
    cuts = rows.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)] or [0.5], 20_000)).first()[0] or []
    starts = sorted({first, *(cuts if ranges > 1 else [])}) if count else [0]
    block = range_number(F.col("at"), starts[1:])
    before = F.pmod(block - 1, F.lit(len(starts)))
    own = F.struct(block.alias("block"), F.lit(False).alias("guest"))
    both = F.array(own, F.struct(before.alias("block"), F.lit(True).alias("guest")))
    placed = rows.select("id", "text", "at", F.explode(F.when(F.col("at").isin(starts), both).otherwise(F.array(own))).alias("place"))
    order = Window.partitionBy("place.block").orderBy("place.guest", "at", "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).where(~F.col("place.guest")).select("id", "text", "next_text")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half is the
    beginning of the next document, and how alike the document is to both."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substr("next_text", F.lit(1), half))
    hashed = (with_next_text(spark.read.parquet(f"{tables}/documents.parquet")).withColumn("edited", edited)
              .select("id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                      paragraphs(F.col("text")).alias("own"), paragraphs(F.col("edited")).alias("changed"),
                      paragraphs(F.col("next_text")).alias("following"))
              .withColumns({name: sketch(name) for name in ("own", "changed", "following")}))
    return hashed.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"),
                         fingerprint("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
                         likeness("own", "following").alias("near_next"))
