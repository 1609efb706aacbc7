"""HTML extraction by wrapper induction.

Pages of a host mostly come from a few templates. Their element trees are aligned by
simple tree matching and merged into one tree for each host, its wrapper. Every block
of a page then has a slot in the wrapper. Text that a slot holds on nearly every page
that has the slot is part of the template; text that varies is content. Menus, adverts, forms and the like
vary as well, so they are told by their elements and class names (see ``html_tree``).
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from careflow.llm.html_tree import INLINE, Node, article_blocks, parse
from careflow.llm.reputation import host_of
from careflow.session import scratch_dir

#: Text is part of the template if this share of the different pages that have its slot have it there.
CONSTANT_SHARE = 0.9
#: Near copies of a page share its article as well. So the common text stays if less than this share of a page would be left.
LEAST_LEFT = 0.2
#: A host's trees are first merged in this many parts.
PARTS = 32
TREES = pa.schema({"host": pa.string(), "tree": pa.string()})
KEYS = pa.schema({"host": pa.string(), "page": pa.int64(), "slot": pa.int64(), "key": pa.int64()})

#: An outline: label and the outlines of different children in a row.
Outline = tuple[str, tuple]


def outline(node: Node, place: tuple[int, ...] = ()) -> Outline:
    """The tree of block elements. Equal neighbours count as one, so the number of paragraphs doesn't matter."""
    node.place, kept = place, []
    for child in node.children:
        if child.tag in INLINE or child.hidden:
            _share_place(child, place)
            continue
        below = outline(child, (*place, len(kept)))
        if kept and kept[-1] == below:
            outline(child, (*place, len(kept) - 1))
        else:
            kept.append(below)
    return node.label, tuple(kept)


def _share_place(node: Node, place: tuple[int, ...]) -> None:
    node.place = place
    for child in node.children:
        _share_place(child, place)


@lru_cache(maxsize=100_000)
def matching(a: Outline, b: Outline) -> int:
    """Simple tree matching: the most nodes that two trees share in the same order and nesting."""
    if a[0] != b[0]:
        return 0
    return 1 + _best(a[1], b[1])[-1][-1]


def _best(a: tuple, b: tuple) -> list[list[int]]:
    """best[i][j]: the most shared nodes among the first i and the first j children."""
    best = [[0] * (len(b) + 1)]
    for one in a:
        above, row = best[-1], [0]
        for j, other in enumerate(b):
            row.append(max(above[j + 1], row[j], above[j] + matching(one, other)))
        best.append(row)
    return best


def _aligned(a: tuple, b: tuple) -> list[tuple[int | None, int | None]]:
    """Children of two nodes in a common order: pairs that match, and those of one side alone."""
    best, i, j, pairs = _best(a, b), len(a), len(b), []
    while i or j:
        if i and j and (gain := matching(a[i - 1], b[j - 1])) and best[i][j] == best[i - 1][j - 1] + gain:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            pairs.append((None, j))
        else:
            i -= 1
            pairs.append((i, None))
    return pairs[::-1]


def merge(a: Outline, b: Outline) -> Outline:
    """One tree that holds both, with matching nodes joined."""
    if a == b:
        return a
    children = [
        merge(a[1][i], b[1][j]) if i is not None and j is not None else a[1][i] if j is None else b[1][j]
        for i, j in _aligned(a[1], b[1])
    ]
    return a[0], tuple(children)


@lru_cache(maxsize=1000)
def slots(page: Outline, wrapper: Outline) -> dict[tuple[int, ...], str]:
    """The wrapper's node for every node of a page's outline, both by their places."""
    found, open_pairs = {(): ""}, [((), page, "", wrapper)]
    while open_pairs:
        place, own, slot, other = open_pairs.pop()
        for i, j in _aligned(own[1], other[1]):
            if i is not None and j is not None:
                found[(*place, i)] = f"{slot}/{j}"
                open_pairs.append(((*place, i), own[1][i], found[(*place, i)], other[1][j]))
    return found


@lru_cache(maxsize=1000)
def _read(tree: str) -> Outline:
    frozen = lambda node: (node[0], tuple(map(frozen, node[1])))
    return frozen(json.loads(tree))


def _hash(name: str) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little", signed=True)


def _labels(node: Node) -> str:
    """The element's label, after those of the elements up to its block if it flows within a line."""
    labels = [node.label]
    while node.tag in INLINE:
        node = node.parent
        labels.append(node.label)
    return " ".join(reversed(labels))


def _block_keys(source: str, tree: str) -> list[tuple[str, int, int]]:
    """The article's blocks on a page, each with a hash of its slot in the wrapper, and one of slot and text.

    A slot is the wrapper's node around the block and the block's labels. Equal siblings share
    one, because elements that only some pages have shift the others.
    """
    root, blocks = parse(source)
    found = slots(outline(root), _read(tree))
    named = [(text, f"{found.get(node.place[:-1], '')} {_labels(node)}") for text, node in article_blocks(blocks)]
    return [(text, _hash(slot), _hash(f"{slot} {text}")) for text, slot in named]


def _without_template(source: str, tree: str, constant: list[int]) -> list[str]:
    """The article's blocks that are not part of the template."""
    blocks = _block_keys(source, tree)
    rest = [text for text, _, key in blocks if key not in constant]
    whole = [text for text, _, _ in blocks]
    return rest if sum(map(len, rest)) >= LEAST_LEFT * sum(map(len, whole)) else whole


def _merge_trees(host: str, trees: Iterable[Outline]) -> dict[str, str]:
    return {"host": host, "tree": json.dumps(reduce(merge, trees))}


def _page_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One merged tree for each host in a batch."""
    for batch in batches:
        trees = defaultdict(set)
        for host, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            trees[host].add(outline(parse(source)[0]))
        yield pa.RecordBatch.from_pylist([_merge_trees(h, sorted(t)) for h, t in trees.items()], TREES)


def _host_tree(table: pa.Table) -> pa.Table:
    trees = [_read(t) for t in sorted(table.column("tree").to_pylist())]
    return pa.Table.from_pylist([_merge_trees(table.column("host")[0].as_py(), trees)], TREES)


def _page_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page, source, tree in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            # A slot itself counts as a key, for the number of pages that have it.
            keys = {(slot, key) for _, slot, own in _block_keys(source, tree) for key in (slot, own)}
            rows += [{"host": host, "page": page, "slot": slot, "key": key} for slot, key in keys]
        yield pa.RecordBatch.from_pylist(rows, KEYS)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, tree, constant in zip(*(batch.column(c).to_pylist() for c in ("html", "tree", "constant")), strict=True):
            if tree is None:
                kept = [text for text, _ in article_blocks(parse(source)[1])]
            else:
                kept = _without_template(source, tree, constant)
            texts.append("\n\n".join(kept))
        kept = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(kept, ["page_id", "url", "text"])


def _written(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """The rows from files, whose size tells Spark whether a join can broadcast them."""
    path = scratch_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def induce_wrappers(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Return host, tree and constant for each host of ``pages`` (host, html) whose template has text in the article.

    ``tree`` is the merged element tree; ``constant`` are hashes of a slot and its text.
    """
    parts = pages.select("host", "html").mapInArrow(_page_trees, "host string, tree string").distinct()
    for key in (["host", F.pmod(F.xxhash64("tree"), F.lit(PARTS))], ["host"]):
        parts = parts.groupBy(*key).applyInArrow(_host_tree, "host string, tree string")
    trees = _written(spark, parts, "page-trees")
    # Equal pages count once: many copies of a page do not make its text a template.
    keyed = pages.select("host", F.xxhash64("html").alias("page"), "html")
    blocks = keyed.join(trees, "host").select("host", "page", "html", "tree").mapInArrow(_page_keys, "host string, page long, slot long, key long")
    repeated = _written(spark, blocks.distinct().groupBy("host", "slot", "key").count().filter("count > 1"), "page-texts")
    having = repeated.filter("key = slot").select("host", "slot", F.col("count").alias("pages"))
    constant = repeated.filter("key != slot").join(having, ["host", "slot"]).filter(F.col("count") >= CONSTANT_SHARE * F.col("pages"))
    found = constant.groupBy("host").agg(F.collect_list("key").alias("constant"))
    return _written(spark, found.join(trees, "host"), "wrappers")


def extract_articles(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line. Pages that are null, empty or without an article have an
    empty text. Repeated rows come back as often as they are given; other columns are
    ignored. Pages without a host in their url are treated as those of one host.
    """
    located = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrapped = located.join(induce_wrappers(spark, located), "host", "left").select("page_id", "url", "html", "tree", "constant")
    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])
    return wrapped.mapInArrow(_contents, schema).withColumn("n_chars", F.char_length("text").cast("long"))
