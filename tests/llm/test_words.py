"""Word hashes cover every byte of a word."""

import re

from dockflow.llm.words import GROUP_CHARS, read_words

TEXTS = ["", "one two", "x" * 17 + " " + "y" * 40, "tail\twith\x0bspaces \n", "ab" * 30 + "c", "日本語の文章は空白を含まないので長く続きます。", "é" * 9]


def test_words_are_found_whole():
    words = read_words([t.encode() for t in TEXTS])
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in TEXTS]
    assert words.length.tolist() == [len(w.encode()) for t in plain for w in t]
    assert [b - a for a, b in zip(words.begin, words.begin[1:])] == [len(t) for t in plain]


def test_any_changed_byte_changes_the_code():
    for size in (1, 7, 8, 9, 15, 16, 17, 24, 25, 63, 64, 200):
        word = bytes(97 + i % 26 for i in range(size))
        variants = [word[:i] + b"Z" + word[i + 1:] for i in range(size)] + [word, word + b"a"]
        variants += [word[8:16] + word[:8] + word[16:]] if size > 16 else []
        codes = read_words(variants).codes()
        assert len(set(codes.tolist())) == len(set(variants))


def test_long_runs_are_cut_into_character_groups():
    text = TEXTS[5]
    groups = [text[i:i + GROUP_CHARS] for i in range(0, len(text), GROUP_CHARS)]
    words = read_words([b"short", text.encode(), b"", b"next one"], cut=True)
    assert words.length.tolist() == [5, *(len(g.encode()) for g in groups), 4, 3]
    assert words.codes()[1:-2].tolist() == read_words([" ".join(groups).encode()]).codes().tolist()
    changed = text[:9] + "新" + text[10:]
    assert (read_words([changed.encode()], cut=True).codes() != read_words([text.encode()], cut=True).codes()).sum() == 1
