"""Token alignment against a plain one that encodes each whole text and walks both token lists."""

import collections
import hashlib
import os
import random

import sentencepiece
from tokenizers import Tokenizer

from reelhouse.llm.alignment import align_tokens

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def bytes_of(token):
    """The bytes of a byte-level token: visible Latin characters stand for themselves, others are moved up."""
    visible = [c for c in range(256) if chr(c).isprintable() and c not in (32, 160, 173)]
    moved = [c for c in range(256) if c not in visible]
    return bytes(ord(c) if ord(c) < 256 else moved[ord(c) - 256] for c in token)


def plainly(texts, folder):
    """Each text's tokens of both kinds, its groups and its links."""
    first = Tokenizer.from_file(os.path.join(folder, FILES[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        parts_a = [bytes_of(first.id_to_token(i)) for i in a]
        parts_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            out.append(([], [], [], []))
            continue
        groups, links, i, j, m, n = [], [], 0, 0, 0, 0
        left, right = [], []
        while i < len(a) or j < len(b):
            if m <= n:
                m += len(parts_a[i])
                left.append(a[i])
                i += 1
            else:
                n += len(parts_b[j])
                right.append(b[j])
                j += 1
            if m == n:
                groups.append((left, right))
                links.append((left[-1], right[-1]))
                left, right = [], []
        out.append((a, b, groups, links))
    return out


def test_against_plain_alignment(spark):
    rng = random.Random(8)
    pieces = ["the", "tion", "é", "漢字", "😀", "👩‍👩‍👧", "\n", " ", "  ", "\t", "\r\n", " ", "　", "\x00", "\x1c", "!", ";", "don't", "12", "ñß", "ĠÃ", "<s>", "</s>"]
    pieces += ["<|endoftext|>", "<0x41>", "()", "́", "Ünder", "ing", ",", "=>", " "]
    texts = [None, "", " ", "\n", "  x", "\ny", "a ", "a\t  b", "a\n", "▁", "word ▁ word", "é", "a" * 3000, " ".join(["long text"] * 4000)]
    texts += ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(1, 30))) for _ in range(600)]
    texts += [texts[20]] * 3
    folder = os.environ["TOKENIZER_DIR"]
    want = plainly(texts, folder)
    times = collections.Counter(link for *_, links in want for link in links)
    most = collections.Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id bigint, text string, links string")
    got = {r.doc_id: r for r in align_tokens(docs, *(os.path.join(folder, name) for name in FILES)).collect()}
    assert len(got) == len(texts) + 1
    for doc_id, (a, b, groups, links) in enumerate(want):
        row = got[doc_id]
        said = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert row.groups_sha256 == (hashlib.sha256(said.encode()).hexdigest() if said else ""), texts[doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert (row.n_best, row.count_sum) == (sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links))
    assert (got[None].n_a, got[None].groups_sha256) == (0, "")


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokens(none, *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES)).count() == 0
