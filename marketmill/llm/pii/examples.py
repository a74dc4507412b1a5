"""Synthetic labelled texts for training the tagger when no real data is available.

Words and names are random syllables, so the tagger has to learn from cues, shapes and repetition.
Headings, all-caps text, plain numbers and cue words in non-PII contexts serve as negative examples.
"""

from __future__ import annotations

import random
import re
import string

from marketmill.llm.pii.patterns import Span, is_card_number
from marketmill.llm.pii.token_graph import CUES

Example = tuple[str, list[Span]]

# `[kind:...]` is an entity, `{cue}` a cue word, `#` a digit and `^` an uppercase letter.
# `{word}` is drawn from the text's vocabulary. A capitalised placeholder gets a capitalised value.
# `{last_lower}` is `{last}` in lowercase. The `uncased` placeholders use a script without case.
_INTRODUCTION_TEMPLATES = (
    "{Title}. [name:{first} {last}]",
    "{Title} [name:{first} {last}]",
    "{naming} {word} [name:{first} {last}]",
    "{naming} [name:{first} {last}]",
    "{Naming}: [name:{first} {last}]",
    "{Greeting} [name:{first} {last}],",
    "{Greeting}, [name:{first} {last}]",
    "{Greeting} {Title}. [name:{first} {last}],",
    "{Role}: [name:{first} {last}]",
    "{role} [name:{first} ^. {last}]",
    "{role} [name:{first} {last}]",
)
_MENTION_TEMPLATES = (
    "[name:{last}]",
    "[name:{first}]",
    "[name:{first} {last}]",
    "[name:{LAST}]",
)
_LOWERCASE_TEMPLATES = (
    "[name:{last_lower}]",
    "[name:{first_lower}]",
    "[name:{first_lower} {last_lower}]",
    "{Title}. [name:{Other}] {word} {word} {word} {word} [name:{other}] {word} [name:{Other}]",
    "{Title} [name:{Other}] {word} {word} {word} {word} [name:{other}]",
    "{Greeting} [name:{Other}], {word} {word} {word} {word} [name:{other}]",
    "{Title}. [name:{rare}]",
    "{title}. [name:{rare}]",
    "{Title}. [name:{uncased}]",
    "{Title}. [name:{uncased} {uncased}]",
    "{Title} [name:{uncased} {uncased}]",
    "{Greeting} [name:{uncased}],",
    "{Greeting} [name:{uncased} {uncased}], {uncased} {uncased}",
    "{naming} {word} [name:{uncased} {uncased}]",
    "{Naming}: [name:{uncased}]",
    "{Role}: [name:{uncased} {uncased}]",
    "{residence} {word} {uncased}. {Phone} {uncased} {uncased}",
    "{role} {word}. {uncased} {uncased} {document} {uncased} {birth} {word} {uncased}",
    "{Month} {uncased} {uncased} {street} {uncased}",
)
_DETAIL_TEMPLATES = (
    "{Title}. [name:{Rare}]",
    "{Title} [name:{Rare}]",
    "{Greeting} [name:{Rare}],",
    "{residence} {word} [address:## {Rare} {Street}]",
    "{Residence}: [address:### {Rare} {Street}]",
    "[address:### {Rare} {Street}]",
    "[address:## {Rare} {Street}]",
    "{residence} {word} [address:{Street} {Rare} ##]",
    "{phone} [phone:###-###-####]",
    "{Phone}: [phone:(###) ###-####]",
    "{phone} {word} {word} [phone:###-####]",
    "{Phone}. [phone:### ### ####]",
    "{Phone}: [phone:##########]",
    # The regex patterns treat adjacent numbers as a single number, and so miss both.
    "[phone:+# (###) ###-####] [card:{card}]",
    "[phone:+## ### ### ####] ##.###.#.##",
    "##.###.#.## [card:{card}]",
    "[card:{card}] ## {word} [phone:+# (###) ###-####] ################",
    "{birth} {word} [birth_date:1#/0#/19##]",
    "{Birth}: [birth_date:19##-0#-1#]",
    "{birth} {word} [birth_date:1# {Month} 19##]",
    "{birth} [birth_date:{Month} 1#, 19##]",
    "{DOCUMENT} [identifier:###-##-####]",
    "{Document}: [identifier:^^####################]",
    "{document} {word} [identifier:^########]",
    "{document} {word} {word} [identifier:#########]",
    "{document} {word} [identifier:{number}] {word} {word} {word} {word} [identifier:{number}]",
)
_NON_PII_TEMPLATES = (
    "{Word} {Word} {Word}",
    "{Rare} {Rare}",
    "{word}. ^. {Rare}",
    "{word} ^. {Rare}. {Word}. ^. ^ {word}",
    "{word}. {Rare}. {Rare}, {Rare}. ^ {Rare}",
    "{place}",
    "{place} {word} {Rare} {place}",
    "{place} {place} {place} {place} {place} {place} {place} {place} {place} {place}",
    "{WORD}!! {RARE}!! {PLACE}!! {WORD}!! {RARE}!! {PLACE}!!",
    "{Rare} | {Word} | {rare} | {Rare}",
    "## {word} ### {word} ####",
    "######### {word} +##",
    "################",
    "###-#### {word} ^########",
    "##.###.#.## {word} #.#.#",
    "{rare}.##@{rare}.example {Rare} {word} ^#^^##^###^^#^##",
    "1# {Month} 20##",
    "{Month} 1#, 20##",
    "{word} 20##-0#-1# {word} 1#/0#/20##",
    "## {Rare} {Word}",
    "{naming} {word} {word} {place}",
    "{naming}. {Word}",
    "{role} {word}. {Word}",
    "{role}. {Rare}",
    "{Greeting} {word}, {Word}",
    "{Role} {Word}",
    "{word} {title} {word} {word}",
    "{word} {street} {word} {place}",
    "{phone} {word} ## {word}",
    "{document} {word} ###",
    "{residence} {word} {place}",
    "{birth} {word} {place}",
)
_ENTITY = re.compile(r"\[(\w+):([^]]*)]|([^[]+)")


def generate_synthetic_examples(count: int = 1_000, seed: int = 0) -> list[Example]:
    """Generate texts with labelled spans. About a third contain no PII."""
    rng = random.Random(seed)
    return [_ExampleGenerator(rng).example() for _ in range(count)]


class _ExampleGenerator:
    """Generates one example with its own random vocabulary, person and place."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._choices = {cue: words.split() for cue, words in CUES.items()} | {
            "word": [self._new_word() for _ in range(25)],
            "card": [self._new_card()],
            "number": [str(rng.randrange(10**7, 10**10))],
            **{
                field: [self._new_word().title()]
                for field in ("first", "last", "place")
            },
            "other": [self._new_word()],
            "uncased": [
                "".join(rng.choices("אבגדהוזחטיכלמנסע", k=5)) for _ in range(200)
            ],
        }
        for field in ("first", "last"):
            self._choices[f"{field}_lower"] = [self._choices[field][0].lower()]

    def example(self) -> Example:
        rng = self._chance
        phrases = ["{word}"] * rng.randint(0, 4)
        phrases += rng.choices(_NON_PII_TEMPLATES, k=rng.randint(2, 8))
        if rng.random() < 2 / 3:
            phrases.append(rng.choice(_INTRODUCTION_TEMPLATES))
            phrases += rng.choices(_MENTION_TEMPLATES, k=rng.randint(0, 3))
            phrases += rng.choices(_DETAIL_TEMPLATES, k=rng.randint(0, 4))
            phrases += rng.choices(_LOWERCASE_TEMPLATES, k=rng.randint(0, 3))
        rng.shuffle(phrases)
        text, spans = "", []
        for kind, entity, plain in _ENTITY.findall(
            " ".join(map(self._sentence, phrases))
        ):
            start, text = len(text), text + re.sub(
                r"\{(\w+)}|[#^]", self._fill, entity or plain
            )
            if kind:
                spans.append(Span(kind, start, len(text)))
        return text, spans

    def _sentence(self, phrase: str) -> str:
        rng = self._chance
        prefix = [rng.choice(["{Word}", "{Rare}"]), *["{word}"] * 5][
            : rng.randint(0, 6)
        ]
        return (
            " ".join([*prefix, phrase, *["{word}"] * rng.randint(0, 5)]).rstrip(",")
            + "."
        )

    def _fill(self, match: re.Match) -> str:
        if not (name := match[1]):
            return self._chance.choice(
                string.digits if match[0] == "#" else string.ascii_uppercase
            )
        is_rare = name.lower() == "rare"
        word = (
            self._new_word()
            if is_rare
            else self._chance.choice(self._choices[name.lower()])
        )
        return (
            word.upper()
            if name.isupper()
            else word.capitalize() if name.istitle() else word
        )

    def _new_word(self) -> str:
        choose = self._chance.choice
        return "".join(
            choose("bdfgklmnprstvz") + choose("aeiou") for _ in range(choose([3, 4]))
        )

    def _new_card(self) -> str:
        prefix = self._chance.randrange(10**14, 10**15)
        return next(
            filter(is_card_number, (f"{prefix}{digit}" for digit in string.digits))
        )
