"""Near-duplicate groups by an exact Jaccard self-join over word shingles, with a token-group matrix.

1. A document's set is its distinct five-word shingles.  Equal sets form one class.
2. Of each class only the shingles with the smallest hashes are looked up first, a little more
   than may be missing from a partner.  Two near-duplicates surely have some of these in common;
   a class that finds too few of its own elsewhere has no partner and is done.
3. All shingles of the other classes are counted.  A shingle held by one class alone can't
   be part of an overlap, so it is left out from here on; a class with too few other
   shingles to reach the threshold is done as well.
4. The rest is partitioned into groups of bounded size, similar classes together: those
   whose most widely held shingle is the same.
   A class is compared with its own group, and with the first group of its family if the
   family fills several.  That already connects most large families.
5. What is left are links between two connected sets of classes.  The matrix stores each
   group's union of shingles.  A class looks up its rarest shingles there, as far as another
   connected set holds them; the number found bounds its overlap with any such member of the
   group, and only groups within the bound are opened.

No link between two connected sets is lost: of a linked pair in two groups, the class of the
set with the larger number opens the other's group.  A set's number is its least key, so
large sets mostly have small ones and are visited rather than visiting.  Of many links only
those that connect something new are returned, so even thousands of similar texts give no
more links than texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import components, stored
from kerbside.llm.words import SPACED, hashed_words, mix, shingles, slices

GROUP_TOKENS = 1 << 19
# A task reports the shingles that it saw at least so often, and keeps track of so many.
REPORTED, TRACKED = 16, 1 << 20
# A shingle with more holders, and a larger share of all, is dealt out by its holders.
FREQUENT_HOLDERS = 1 << 20
# The work is cut into parts of about so many shingles.
PART_SHINGLES = 3 << 19
# The sketch of the classes that may have a partner has so many words of 64 bits at most (8 MB).
SKETCH_WORDS = 1 << 20


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sizes, set keys, shingles): the sorted distinct shingles of each row, one row after the other."""
    doc, value = shingles(hashed_words(texts, SPACED))
    ends = np.searchsorted(doc, np.arange(len(texts) + 1))
    parts = [np.unique(value[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    sizes = np.array([len(p) for p in parts], np.int64)
    keys = np.array([mix(p ^ mix(p + np.uint64(1))).sum(dtype=np.uint64) for p in parts], np.uint64)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return sizes, mix(keys + sizes.astype(np.uint64)).view(np.int64), flat


def _tallied(tokens: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of each shingle.  Beyond ``TRACKED`` shingles all counts are lowered until so few are left."""
    tokens, which = np.unique(tokens, return_inverse=True)
    times = np.bincount(which, times, len(tokens)).astype(np.int64)
    if len(tokens) > TRACKED:
        times -= np.partition(times, -TRACKED - 1)[-TRACKED - 1]
        tokens, times = tokens[times > 0], times[times > 0]
    return tokens, times


def document_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, n_shingles, set_key, common) per document; the set key is null for documents without words.

    One more row per task, the only one with ``common``, counts the shingles that repeat most among its documents.
    """
    names = ["id", "n_shingles", "set_key", "common"]
    counted = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, times, id_kind = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], None
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, keys, flat = _sets(part.column("text"))
                id_kind = part.column(0).type
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(keys, mask=sizes == 0), pa.nulls(len(sizes), counted)], names)
                seen, often = np.unique(flat, return_counts=True)
                tokens.append(seen[often > 1])
                times.append(often[often > 1])
                if sum(map(len, tokens)) > 2 * TRACKED:
                    tokens, times = ([x] for x in _tallied(np.concatenate(tokens), np.concatenate(times)))
        tokens, times = _tallied(np.concatenate(tokens), np.concatenate(times))
        if (times >= REPORTED).any():
            common = [{"token": t, "times": n} for t, n in zip(tokens[times >= REPORTED].view(np.int64).tolist(), times[times >= REPORTED].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.nulls(1, id_kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([common], counted)], names)

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, set_key long, common array<struct<token: long, times: long>>")


def frequent_shingles(found: DataFrame) -> np.ndarray:
    """The sorted shingles that too many documents hold for one task; 2^20 (8 MB) at most, whatever the table."""
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    least = max(FREQUENT_HOLDERS, total >> 20)
    counts = found.where("common is not null").select(F.inline("common")).groupBy("token").agg(F.sum("times").alias("times"))
    return np.sort(np.array([r["token"] for r in counts.where(F.col("times") > least).select("token").collect()], np.int64).view(np.uint64))


def _binary(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut where ``begins`` says."""
    offsets = (np.append(begins, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _packed(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each part with all its entries; ``parts`` is sorted."""
    begins = np.flatnonzero(np.diff(parts, prepend=-1))
    return pa.table({"part": pa.array(parts[begins].astype(np.int32))} | {name: _binary(values, begins) for name, values in columns.items()})


def _read(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The values of all pieces in a binary column."""
    found = [np.zeros(0, kind)]
    for chunk in table.column(name).chunks:
        ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        if len(chunk) and ends[-1] > ends[0]:
            found.append(np.frombuffer(chunk.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind))
    return np.concatenate(found)


def _pieces(parts: np.ndarray, row: np.ndarray, row_keys: np.ndarray, row_sizes: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """Entries cut by ``parts``: each piece lists its rows once, with how many entries each has, and the entries row by row."""
    order = np.lexsort((row, parts))
    parts, row = parts[order], row[order]
    new_piece = np.ones(len(parts), bool)
    new_piece[1:] = parts[1:] != parts[:-1]
    new_row = new_piece.copy()
    new_row[1:] |= row[1:] != row[:-1]
    piece_at, row_at = np.flatnonzero(new_piece), np.flatnonzero(new_row)
    rows = row[row_at]
    first_row = np.searchsorted(row_at, piece_at)
    counts = np.diff(np.append(row_at, len(row))).astype(np.int32)
    by_row = {"keys": row_keys[rows], "sizes": row_sizes[rows].astype(np.int32), "counts": counts}
    return pa.table(
        {"part": pa.array(parts[piece_at].astype(np.int32))}
        | {name: _binary(values, first_row) for name, values in by_row.items()}
        | {name: _binary(values[order], piece_at) for name, values in columns.items()}
    )


def _gathered(table: pa.Table, columns: dict[str, type]) -> tuple[np.ndarray, ...]:
    """The entries of all pieces of one part: set keys, set sizes and the given columns."""
    counts = _read(table, "counts", np.int32)
    by_row = [np.repeat(_read(table, name, kind), counts) for name, kind in (("keys", np.int64), ("sizes", np.int32))]
    return *by_row, *[_read(table, name, kind) for name, kind in columns.items()]


def _part_of(values: np.ndarray, n_parts: int) -> np.ndarray:
    return ((values >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)


def _unseen(keys: np.ndarray, sizes: np.ndarray, seen: set[int]) -> np.ndarray:
    """True for the first row of each set that has shingles and isn't in ``seen`` yet; adds them to it."""
    return np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool) & (sizes > 0)


def looked_up_shingles(docs: DataFrame, text: str, percent: int, frequent: np.ndarray, n_parts: int) -> DataFrame:
    """The shingles by which ``possible_partners`` judges each class, with its key, cut by their hashes into parts.

    A shingle travels as 32 bits beside those that chose its part, and a set key as 48 bits, so the bytes for each
    shingle stay the same however many parts there are.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, keys, tokens = _sets(part.column("text"))
                row = np.repeat(np.arange(len(sizes)), sizes)
                common = np.isin(tokens, frequent)
                if common.any():
                    order = np.lexsort((tokens, common, row))
                    tokens, common = tokens[order], common[order]
                looked_up = np.where(_unseen(keys, sizes, seen), sizes - (sizes * percent + 99) // 100 + 1 + sizes // 8, 0)
                keep = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < looked_up[row]
                row, tokens, common = row[keep], mix(tokens[keep]), common[keep]
                key = keys.view(np.uint64)[row]
                parts = _part_of(np.where(common, mix(key), tokens), n_parts)
                order = np.argsort(parts, kind="stable")
                key = key[order] >> np.uint64(16)
                columns = {"tokens": tokens[order].astype(np.uint32), "low": key.astype(np.uint32), "high": (key >> np.uint64(32)).astype(np.uint16), "common": common[order]}
                yield from _packed(parts[order], columns).to_batches()

    return docs.select(F.col(text).alias("text")).mapInArrow(scatter, "part int, tokens binary, low binary, high binary, common binary")


def possible_partners(docs: DataFrame, text: str, percent: int, frequent: np.ndarray, found: DataFrame) -> DataFrame:
    """(set_key, n) of each class that may have a partner, by a part of its shingles; ``found`` has the sets of all documents.

    Of n shingles a partner holds at least m = n * ``percent`` / 100.  In any common order of shingles, the first few
    that two partners share are among the first n - m + few of each.  So these are looked up, with few = 1 + n / 8; a
    partner may be as small as m, which leaves 1 + m / 8 that are surely found.  The order is that of the hashes, the
    ``frequent`` shingles last; those count as held by others.  Shortened hashes may let a few more classes through.
    """
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    asked = looked_up_shingles(docs, text, percent, frequent, 1 + total // (2 * PART_SHINGLES))
    class_parts = 1 + total // (4 * PART_SHINGLES)

    def count(table: pa.Table) -> pa.Table:
        tokens = _read(table, "tokens", np.uint32)
        order = np.argsort(tokens)
        tokens, common = tokens[order], _read(table, "common", bool)[order]
        key = (_read(table, "low", np.uint32).astype(np.int64) | _read(table, "high", np.uint16).astype(np.int64) << 32)[order]
        begins = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        several = np.minimum.reduceat(key, begins) < np.maximum.reduceat(key, begins)
        held = np.repeat(several, np.diff(np.append(begins, len(tokens)))) | common
        short, hits = np.unique(key[held], return_counts=True)
        return _packed(_part_of(short.astype(np.uint64) << np.uint64(16), class_parts), {"short": short, "hits": hits.astype(np.int32)})

    def add_up(table: pa.Table) -> pa.Table:
        short, which = np.unique(_read(table, "short", np.int64), return_inverse=True)
        hits = np.bincount(which, _read(table, "hits", np.int32), len(short)).astype(np.int64)
        return pa.table([pa.array(short), pa.array(hits)], ["short", "hits"])

    held = asked.groupBy("part").applyInArrow(count, "part int, short binary, hits binary").groupBy("part").applyInArrow(add_up, "short long, hits long")
    classes = found.where("set_key is not null").select("set_key", F.col("n_shingles").alias("n")).distinct()
    surely = F.expr(f"1 + (n * {percent} + 99) div 100 div 8")
    return (
        classes.withColumn("short", F.shiftrightunsigned("set_key", 16))
        .join(held, "short")
        .where(F.col("hits") >= surely)
        .select("set_key", "n")
    )


def _sketch(classes: DataFrame) -> np.ndarray:
    """A Bloom filter of the set keys, two of at least 16 bits for each, but of ``SKETCH_WORDS`` words at most."""
    size = min(SKETCH_WORDS, 1 << (classes.count() // 4).bit_length())
    keys = classes.select(F.explode(F.array("set_key", F.shiftright("set_key", 26))).alias("key"))
    bit = F.expr("shiftleft(1L, cast(shiftright(key, 20) & 63 as int))")
    words = keys.groupBy(F.pmod("key", F.lit(size)).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    sketch = np.zeros(size, np.int64)
    sketch[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return sketch


def _sketched(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for set keys that surely aren't in the sketch."""
    return np.all([sketch[k % len(sketch)] >> (k >> 20 & 63) & 1 for k in (keys, keys >> 26)], axis=0)


def shared_shingles(docs: DataFrame, text: str, percent: int, frequent: np.ndarray, likely: DataFrame) -> DataFrame:
    """(set_key, n, tokens) of each class that may have a partner.

    ``tokens`` are its shingles that other classes hold too, rarest first.  Only the ``likely`` classes (set_key, n) are
    looked at, and few others that their sketch can't tell from them.  The work is cut by shingle hash into parts.  The
    ``frequent`` shingles (sorted) would overfill theirs: they are dealt out by their holders instead, and count as held by others.
    """
    total = likely.agg(F.sum("n")).first()[0] or 0
    n_parts = 1 + total // PART_SHINGLES
    sketch = _sketch(likely)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, keys, tokens = _sets(part.column("text"))
                new = _unseen(keys, sizes, seen) & _sketched(sketch, keys)
                row = np.repeat(np.arange(len(sizes)), sizes)
                keep = new[row]
                row, tokens = row[keep], tokens[keep]
                by = np.where(np.isin(tokens, frequent), mix(keys.view(np.uint64))[row], tokens)
                yield from _pieces(_part_of(by, n_parts), row, keys, sizes, {"tokens": tokens}).to_batches()

    def count(table: pa.Table) -> pa.Table:
        keys, sizes, tokens = _gathered(table, {"tokens": np.uint64})
        order = np.argsort(tokens)
        sorted_tokens = tokens[order]
        again = np.zeros(len(tokens), bool)
        again[1:] = sorted_tokens[1:] == sorted_tokens[:-1]
        again[:-1] |= again[1:]
        again |= np.isin(sorted_tokens, frequent)
        at = order[again]
        at = at[np.lexsort((keys[at], tokens[at]))]  # copies in other tasks have sent the same set again
        t, k, n = tokens[at], keys[at], sizes[at]
        first = np.ones(len(at), bool)
        first[1:] = (t[1:] != t[:-1]) | (k[1:] != k[:-1])
        t, k, n = t[first], k[first], n[first]
        _, which, holders = np.unique(t, return_inverse=True, return_counts=True)
        holders = np.where(np.isin(t, frequent), np.iinfo(np.int32).max, holders[which])
        t, k, n, holders = t[holders > 1], k[holders > 1], n[holders > 1], holders[holders > 1]
        row_keys, some, row = np.unique(k, return_index=True, return_inverse=True)
        parts = _part_of(mix(row_keys.view(np.uint64)), n_parts)
        return _pieces(parts[row], row, row_keys, n[some], {"tokens": t, "holders": holders.astype(np.int32)})

    def collect(table: pa.Table) -> pa.Table:
        keys, sizes, tokens, holders = _gathered(table, {"tokens": np.int64, "holders": np.int32})
        order = np.lexsort((tokens, holders, keys))
        keys, sizes, tokens, holders = keys[order], sizes[order], tokens[order], holders[order]
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        keep = counts * 100 >= percent * sizes[first]
        entries = np.repeat(keep, counts)
        ends = np.concatenate([[0], np.cumsum(counts[keep])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, tokens[entries])
        return pa.table([pa.array(keys[first][keep]), pa.array(sizes[first][keep].astype(np.int64)), lists], ["set_key", "n", "tokens"])

    pieces = "part int, keys binary, sizes binary, counts binary, tokens binary"
    return (
        docs.select(F.col(text).alias("text"))
        .mapInArrow(scatter, pieces)
        .groupBy("part")
        .applyInArrow(count, f"{pieces}, holders binary")
        .groupBy("part")
        .applyInArrow(collect, "set_key long, n long, tokens array<long>")
    )


def _grouped(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Add ``group``: classes with the same most widely held shingle together, about ``group_tokens`` shingles in each at most.

    Where these fill several groups, ``first`` is one of them, the same for all.
    """
    dealt = sets.withColumn("hand", F.element_at("tokens", -1))
    hands = dealt.groupBy("hand").agg(F.sum(F.size("tokens")).alias("held"))
    total = hands.agg(F.sum("held")).first()[0] or 0
    large = hands.where(F.col("held") > group_tokens).withColumn("cuts", F.ceil(F.col("held") / group_tokens)).drop("held")
    cut = F.xxhash64("hand", F.pmod(F.xxhash64("set_key"), "cuts"))
    first = F.when(F.col("cuts").isNotNull(), F.xxhash64("hand", F.lit(0).cast("long")))
    return (
        dealt.join(F.broadcast(large), "hand", "left")
        .withColumn("group", F.coalesce(cut, F.pmod("hand", F.lit(1 + total // group_tokens))))
        .withColumn("first", first)
        .drop("hand", "cuts")
    )


def _opened(placed: DataFrame, percent: int) -> DataFrame:
    """(set_key, group): the groups in which a class may have a partner of a ``family`` before its own."""
    matrix = placed.select(F.explode("tokens").alias("token"), F.col("group").alias("other"), "family").groupBy("token", "other").agg(F.min("family").alias("least"))
    # Up to ``spare`` of a class's shared shingles may be missing from a partner.
    spare = F.size("tokens") - F.ceil(F.col("n") * percent / 100)
    asked = F.least(F.size("tokens").cast("long"), spare + F.greatest(spare, F.lit(8)))
    probes = placed.select("set_key", "group", "family", (asked - spare).alias("needed"), F.explode(F.slice("tokens", F.lit(1), asked.cast("int"))).alias("token"))
    met = probes.join(matrix, "token").where("other <> group and least < family").groupBy("set_key", "other", "needed").count()
    return met.where("count >= needed").select("set_key", F.col("other").alias("group"))


def _compare(table: pa.Table, percent: int, inside: bool) -> pa.Table:
    """(a, b): links that connect a group's guests with members of other families, and the members if asked for."""
    table = table.combine_chunks().sort_by([("guest", "ascending"), ("set_key", "ascending")])
    keys, sizes = table.column("set_key").to_numpy(), table.column("n").to_numpy()
    members = len(keys) - int(np.sum(table.column("guest").to_numpy()))
    lists = table.column("tokens").combine_chunks()
    ends = lists.offsets.to_numpy().astype(np.int64)
    tokens = lists.values.to_numpy()
    owner = np.repeat(np.arange(len(keys)), np.diff(ends))
    _, number = np.unique(tokens, return_inverse=True)
    held = np.argsort(number[: ends[members]], kind="stable")  # the members' postings, by shingle
    holder = owner[: ends[members]][held]
    first = np.searchsorted(number[: ends[members]][held], np.arange(number.max(initial=-1) + 2))
    family = table.column("family").to_numpy()
    root = np.unique(family[:members], return_index=True, return_inverse=True)
    root = root[1][root[2]].tolist()

    def root_of(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for one in range(0 if inside else members, len(keys)):
        own = number[ends[one] : ends[one + 1]]
        low, times = first[own], first[own + 1] - first[own]
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        both = np.bincount(holder[at], minlength=members)
        near = np.flatnonzero((both * 100 >= percent * (sizes[one] + sizes[:members] - both)) & (family[:members] != family[one]))
        if one < members:
            for other in near[near < one].tolist():
                if (x := root_of(one)) != (y := root_of(other)):
                    root[x] = y
                    links.append((keys[one], keys[other]))
        else:
            links += [(keys[one], keys[other]) for other in {root_of(other): other for other in near.tolist()}.values()]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _met(members: DataFrame, guests: DataFrame, percent: int, inside: bool) -> DataFrame:
    """(a, b): links found by comparing the ``guests``, classes like the members, with the members of the group they visit.

    The guests of a group are dealt out over several tasks if they are many; each has all members.
    """
    most = 8192
    tasks = F.broadcast(guests.groupBy("group").agg(F.ceil(F.count("*") / most).alias("deals")))  # groups are large, so they are few
    columns = ["group", "deal", "guest", "set_key", "n", "family", "tokens"]
    deals = F.sequence(F.lit(0).cast("long"), F.coalesce("deals", F.lit(1).cast("long")) - 1)
    hosts = members.join(tasks, "group", "left" if inside else "inner").withColumn("deal", F.explode(deals)).withColumn("guest", F.lit(0))
    visits = guests.join(tasks, "group").withColumn("deal", F.pmod(F.xxhash64("set_key"), "deals")).withColumn("guest", F.lit(1))
    both = hosts.select(columns).unionByName(visits.select(columns))
    return both.groupBy("group", "deal").applyInArrow(lambda table: _compare(table, percent, inside), "a long, b long")


def links(sets: DataFrame, percent: int, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """(a, b): links between classes that connect every class with all that links lead to."""
    grouped = stored(_grouped(sets, group_tokens), "grouped")
    alone = grouped.withColumn("family", F.col("set_key"))
    near = stored(_met(alone, alone.where("first <> group").withColumn("group", F.col("first")), percent, True), "near")
    families = components(near).withColumnRenamed("node", "set_key")
    placed = stored(grouped.join(families, "set_key", "left").withColumn("family", F.coalesce("component", "set_key")).drop("component", "first"), "placed")
    guests = placed.drop("group").join(stored(_opened(placed, percent), "opened"), "set_key")
    return near.unionByName(_met(placed, guests, percent, False))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id) for every document.

    Two documents are linked when they share at least ``percent`` percent of the union
    of their shingles; ``component_id`` is the smallest key that links lead to.  Texts
    are compared by their words, A-Z in lower case; with fewer than five words the whole
    sequence is the only shingle.  Null, empty and blank texts have no shingle and no
    link.  Repeated rows come back repeated.  Other columns aren't read.
    """
    found = stored(document_sets(docs, key, text), "sets")
    frequent = frequent_shingles(found)
    found = found.where("common is null").drop("common")
    likely = stored(possible_partners(docs, text, percent, frequent, found), "likely")
    shared = stored(shared_shingles(docs, text, percent, frequent, likely), "shared")
    merged = components(links(shared, percent)).withColumnRenamed("node", "set_key")
    classes = found.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("least"))
    families = classes.join(merged, "set_key", "left").select("set_key", "least", F.coalesce("component", "set_key").alias("family"))
    smallest = families.groupBy("family").agg(F.min("least").alias("component_id"))
    return (
        found.join(families.join(smallest, "family").select("set_key", "component_id"), "set_key", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
