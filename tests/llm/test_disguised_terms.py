"""Terms with a digit or sign in place of a letter."""

from __future__ import annotations

import pytest

from quern.llm.toxicity import _matcher, build_trie, make_lexicon, terms_within, text_features

LEXICON = make_lexicon({"moron": 4.0, "stupid": 5.0, "scum": 6.0, "hell": 3.0})


# Misspelled on purpose for the test.
@pytest.mark.parametrize(("text", "weight"), [
    ("You m0ron!", 4), ("so stup1d, really", 5), ("(stu.pid)", 5), ("sc*m", 6), ("$cum", 6), ("5cum.", 6), ("a moro9", 4),
    ("he'll come on the 4th", 0), ("scam slum", 0)])
def test_digits_and_signs_do_not_hide_terms(text, weight):
    assert text_features([text], LEXICON, _matcher(LEXICON))[0, 3] == weight


def test_a_term_is_counted_once():
    assert text_features(["moron-like"], LEXICON, _matcher(LEXICON))[0].tolist()[1:4] == [4, 0, 0]


def test_accents_may_be_left_out():
    lexicon = make_lexicon({"blöde": 4.0, "ñoño": 3.0, "éééé": 2.0})
    assert text_features(["so blode", "ñono du", "eééé"], lexicon, _matcher(lexicon))[:2, 3].tolist() == [4, 0]


def test_only_the_word_itself_opens_branches():
    opened = []

    class Node(dict):
        def items(self):
            opened.append(self)
            return super().items()

    def counted(node):
        return Node({letter: child if letter == "" else counted(child) for letter, child in node.items()})

    word = "abcdefghijkl"
    close = [f"{word[:i]}z{word[i + 1:]}" for i in range(len(word))]
    trie = counted(build_trie(close + [f"{word[:i]}zz{word[i + 2:]}" for i in range(len(word) - 1)]))
    assert terms_within(word, trie) == sorted(close)
    assert len(opened) <= len(word) + 1
