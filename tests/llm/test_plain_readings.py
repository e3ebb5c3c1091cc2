"""Whole results of the corpus jobs against plain Python over stored tables with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from windsock.llm import (
    context_tree, decontamination, mixing, near_duplicates, quality_rules, secret_scan, sharding, token_counts, url_rules)

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(row["doc_id"], row["text"] or "", row["source"])
            for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]


def same_rows(frame, columns, expected):
    """``expected`` has one tuple per row, repeated rows included."""
    assert Counter(map(tuple, frame.select(*columns).collect())) == Counter(expected)


def test_mix_meets_its_targets(spark, folder, docs):
    sizes, whole = [len(WORD.findall(text)) for _, text, _ in docs], Counter()
    for (_, _, source), size in zip(docs, sizes):
        whole[source] += size
    sources = sorted(whole, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[at % 3] for at, source in enumerate(sources)}
    targets, free, left = {}, [source for source in sources if whole[source]], 1.5 * sum(sizes)
    while free:
        shares = {source: left * weights[source] / sum(weights[other] for other in free) for source in free}
        above = [source for source in free if shares[source] > 2 * whole[source]]
        targets |= {source: 2 * whole[source] for source in above} or shares
        left -= sum(2 * whole[source] for source in above)
        free = [source for source in free if above and source not in above]

    rows = mixing.mix_corpus(spark, folder).collect()
    assert Counter((row["doc_id"], row["size"], row["source_size"]) for row in rows) == Counter(
        (doc_id, size, whole[source]) for (doc_id, _, source), size in zip(docs, sizes))
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
    # Sources of equal size are told apart by their targets.
    taken = Counter()
    for row in rows:
        taken[row["source_size"], round(row["target"], 3)] += row["taken"]
    expected = Counter()
    for source in sources:
        expected[whole[source], round(targets.get(source, 0.0), 3)] += targets.get(source, 0.0)
    assert taken.keys() == expected.keys()
    assert all(abs(taken[key] - expected[key]) <= 2 * mixing.BLOCK_WORDS for key in taken)


def test_passages_of_the_benchmark_are_found(spark, folder, docs):
    def plain(text):
        return " ".join(re.findall("[a-z0-9]+", text.lower()))

    items = [(row["item_id"], plain(row["text"] or "")) for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    whole = {doc_id for doc_id, text, _ in docs if doc_id is not None
             for _, item in items if item.count(" ") >= 11 and f" {item} " in f" {plain(text)} "}
    rows = decontamination.find_corpus_leaks(spark, folder).collect()
    assert whole and whole <= {row["doc_id"] for row in rows}
    texts, passages = defaultdict(set), defaultdict(set)
    for doc_id, text, _ in docs:
        texts[doc_id].add(plain(text))
    for item_id, item in items:
        passages[item_id].add(item)
    # Whatever is reported has the stated number of words in common with its item.
    for row in rows:
        assert row["equal_words"] >= 12
        assert any(sum((Counter(text.split()) & Counter(item.split())).values()) >= row["equal_words"]
                   for text in texts[row["doc_id"]] for item in passages[row["item_id"]])


def test_shards_are_even_and_without_gaps(spark, folder, docs):
    rows = sharding.shard_corpus(spark, folder).collect()
    assert Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode())) for doc_id, text, _ in docs)
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(sorted(row["slot"] for row in shard) == list(range(len(shard))) for shard in shards.values())
    assert set(shards) <= set(range(24)) and {row["law"] for row in rows} == {"bytes"}
    sizes = [sum(row["size"] for row in shard) for shard in shards.values()]
    assert max(sizes) <= sum(sizes) / 24 * 1.1 + max(row["size"] for row in rows)


def test_single_word_scores(spark, folder, docs):
    def tokens(text):
        return [*WORD.findall(lower(text)), None]

    def held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(token for doc_id, text, _ in docs if doc_id is not None and not held_out(doc_id) for token in tokens(text))
    total, whole = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    rows = [row for row in context_tree.score_corpus(spark, folder).collect() if row["doc_id"] is not None]
    expected = [(doc_id, held_out(doc_id), len(found), sum(counts[token] > 0 for token in found), total,
                 round(sum(math.log10(counts[token] + 1) - whole for token in found), 4))
                for doc_id, text, _ in docs if doc_id is not None for found in [tokens(text)]]
    assert Counter((*row[:5], round(row["base_score"], 4)) for row in rows) == Counter(expected)
    sizes = {(doc_id, len(text.encode()) + 1) for doc_id, text, _ in docs}
    assert all((row["doc_id"], round(-row["score"] * math.log2(10) / row["bits_per_byte"])) in sizes for row in rows)


def test_texts_with_common_runs_share_a_group(spark, folder, docs):
    runs = {}
    for doc_id, text, _ in docs:
        found = WORD.findall(lower(text))
        if doc_id is not None and len(found) >= 10:
            runs[doc_id, text] = {tuple(found[at:at + 5]) for at in range(len(found) - 4)}
    holders = defaultdict(list)
    for key, own in runs.items():
        for run in own:
            holders[run].append(key)
    common = Counter((one, two) for keys in holders.values() for at, one in enumerate(keys) for two in keys[:at])
    near = [(one, two) for (one, two), both in common.items() if both >= 0.8 * len(runs[one] | runs[two])]
    groups = defaultdict(set)
    for row in near_duplicates.group_corpus(spark, folder).collect():
        groups[row["doc_id"]].add(row["group_id"])
    assert near and all(groups[one[0]] & groups[two[0]] for one, two in near)


def test_tokens_of_whole_texts(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counts = [len(found) for found in tokenizer.encode_batch([text for _, text, _ in docs], add_special_tokens=False)]
    same_rows(token_counts.count_corpus_tokens(spark, folder), ["doc_id", "n_bytes", "n_tokens", "over_limit"],
              [(doc_id, len(text.encode()), count, count > 1024) for (doc_id, text, _), count in zip(docs, counts)])


def test_repetition_counts(spark, folder, docs):
    def counts(text):
        found = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(found[at:at + 8]) for at in range(len(found) - 7)]
        times = Counter(windows)
        repeated = {at + step for at, window in enumerate(windows) if times[window] > 1 for step in range(8)}
        failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), failed)

    rows = quality_rules.judge_corpus_quality(spark, folder)
    same_rows(rows, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
              [(doc_id, *counts(text)) for doc_id, text, _ in docs])
    assert rows.where("base_failed AND kept").isEmpty() and not rows.where("kept").isEmpty()


def test_fixed_patterns_of_secrets(spark, folder, docs):
    patterns = [
        (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
         r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16)]

    def base(text):
        spans = [(found.start(), kind, found.end()) for kind, (pattern, group, least) in enumerate(patterns)
                 for found in re.finditer(pattern, text) if len(found[group]) >= least]
        written = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        return *(sum(span[1] == kind for span in spans) for kind in range(3)), hashlib.sha256(written.encode()).hexdigest()

    rows = secret_scan.scan_corpus_secrets(spark, folder)
    same_rows(rows, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], [(doc_id, *base(text)) for doc_id, text, _ in docs])
    # Every value of an assignment has its cost, also where a pattern covers it.
    assert rows.where("n_assign > 0 AND guess_costs = ''").isEmpty()


def test_site_rules(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

    def judged(url):
        _, mark, rest = (url or "").partition("://")
        host = lower(re.match("[^/?#]*", rest)[0]) if mark else ""
        path = re.match("[^?#]*", rest[len(host):])[0] if mark else ""
        fitting = [rule for rule in rules for site, slash, start in [rule.partition("/")]
                   if f".{host}".endswith(f".{site}") and path.startswith(slash + start)]
        return host, path, max(fitting, key=len, default=None)

    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    rows = url_rules.filter_page_urls(spark, folder)
    same_rows(rows, ["page_id", "host", "path", "rule"], [(page_id, *judged(url)) for page_id, url in pages])
    assert all(row["verdict"] == rules.get(row["rule"], row["verdict"]) for row in rows.collect())
