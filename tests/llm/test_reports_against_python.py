"""Check the reports that have SQL equivalents against pure Python reference implementations as well."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.llm import queries
from tests.support.compare import read_input_rows, collect_sorted_tuples


def read_texts(folder, table="documents", key_column="doc_id", text_column="text"):
    return {
        row[key_column]: (row[text_column] or "").encode()
        for row in read_input_rows(folder, table)
    }


def test_warc_round_trip_with_revisit_records(spark, tiny_dir, tmp_path):
    pages = read_input_rows(tiny_dir, "pages")
    pages += [page | {"page_id": -1 - page["page_id"]} for page in pages[::3]]
    pages += [
        pages[0] | {"page_id": 10**9 + i, "html": html}
        for i, html in enumerate([None, "é" * 49, "é" * 50] * 2)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")

    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        read_texts(tmp_path, "pages", "page_id", "html").items()
    ):
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *record_fields)
        )
    assert (
        collect_sorted_tuples(queries.warc_round_trip(spark, str(tmp_path))) == expected
    )


def test_exact_duplicates(spark, tiny_dir):
    ids_by_text = defaultdict(list)
    for doc_id, text in read_texts(tiny_dir).items():
        ids_by_text[text].append(doc_id)
    assert collect_sorted_tuples(queries.exact_duplicates(spark, tiny_dir)) == sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_common_lines(spark, tiny_dir):
    lines_by_doc = {
        doc_id: text.split(b"\n") for doc_id, text in read_texts(tiny_dir).items()
    }
    doc_counts = Counter(
        key
        for lines in lines_by_doc.values()
        for key in {line.strip().lower() for line in lines}
        if key
    )
    expected = []
    for doc_id, lines in sorted(lines_by_doc.items()):
        kept_lines = [line for line in lines if doc_counts[line.strip().lower()] < 10]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                sha256(b"\n".join(kept_lines)).hexdigest(),
            )
        )
    assert collect_sorted_tuples(queries.common_lines(spark, tiny_dir)) == expected


def test_benchmark_overlap(spark, tiny_dir):
    def tokenize_words(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()))

    item_ids_by_ngram, expected = defaultdict(set), []
    for item in read_input_rows(tiny_dir, "benchmark"):
        words = tokenize_words((item["text"] or "").encode())
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(str(item["item_id"]))
    for doc_id, text in sorted(read_texts(tiny_dir).items()):
        words = tokenize_words(text)
        hit_words = set()
        item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + width]):
                    hit_words.update(range(start, start + width))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_words),
                len(item_ids),
                digest,
                bool(hit_words) and 20 * len(hit_words) >= len(words),
            )
        )
    assert collect_sorted_tuples(queries.benchmark_overlap(spark, tiny_dir)) == expected
