"""A grammar that scores abusive clauses by composing five weighted finite-state transducers (FSTs).

An abusive word can be tagged as an attack or as an ordinary word, and each accepted path has exactly
one attack. A clause's weight is therefore the sum over its attacks, each scaled by its target and by
whether it is negated or occurs in reported speech.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import regex

from ordertide.llm.transducers import WeightedSymbols, Transducer

WORD = "word"
QUOTE = "quote"
INSULT = "insult"
THREAT = "threat"
HARM = "harm"
INTENT = "intent"
YOU = "you"
YOURSELF = "yourself"
OTHERS = "others"
NEGATION = "not"
REPORT = "report"
_ALPHABET = (
    WORD,
    QUOTE,
    INSULT,
    THREAT,
    HARM,
    INTENT,
    YOU,
    YOURSELF,
    OTHERS,
    NEGATION,
    REPORT,
)
_ATTACK_SYMBOLS = (INSULT, THREAT)

# The words of each class in English, German, French and Spanish. "t" comes from tokenizing "don't" and "isn't".
_FUNCTION_WORDS = {
    INTENT: "will ll gonna going shall should must hope deserve deserves werde werden sollte vais allons voy vamos",
    YOU: "you your du dich dir euch tu toi vous tú usted eres",
    YOURSELF: "yourself yourselves",
    OTHERS: "he him she her they them people everyone ihn leute ils gens ellos ellas gente",
    NEGATION: "not no never t nobody hardly nicht kein keine niemals pas jamais nunca",
    REPORT: "said says wrote writes called told claimed shouted quoted alleged sagte nannte schrieb dit dijo llamó",
}
_HARM_WORDS = """
    kill murder shoot stab strangle hang beat hurt burn rape lynch torture
    töten umbringen erschießen sterben tuer crever matar matarte morir
"""
SEED_INSULTS = """
    asshole assholes bastard bastards bitch cretin degenerate dickhead dimwit disgusting dumb dumbass fool idiot idiots
    imbecile jackass jerk loser losers moron morons pathetic prick scum scumbag slut stupid vermin whore worthless
    abschaum arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud salope
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

_REPORTED_SPEECH_WEIGHT = 0.2
_NEGATION_WEIGHT = 0.05
_NEGATION_WINDOW = 3
_INTENT_WINDOW = 4
_TARGET_WEIGHTS = {
    INSULT: {YOU: 1.5, OTHERS: 1.0, None: 0.5},
    THREAT: {YOU: 3.0, OTHERS: 2.0, None: 0.0},
}
_DEFAULT_SYMBOLS: WeightedSymbols = ((WORD, 1.0),)
_QUOTE_MARKS = '"“”„«»'
_CLAUSE_PATTERN = regex.compile(r"[^.!?;\n]+|\n")
_TOKEN_PATTERN = regex.compile(rf"[\p{{L}}\p{{N}}\p{{M}}]+|[{_QUOTE_MARKS}]")


class ClauseGrammar:
    """The composed transducer and its lexicon. ``insults`` maps words to weights from 0 to 1."""

    def __init__(self, insults: Mapping[str, float]):
        transducers = [
            _build_threat_fst(),
            _build_single_attack_fst(),
            _build_negation_fst(),
            _build_reported_speech_fst(),
            _build_target_fst(),
        ]
        self._machine = reduce(Transducer.compose, transducers)
        attacks = {word: (INSULT, weight) for word, weight in insults.items()}
        attacks |= dict.fromkeys(_HARM_WORDS.split(), (HARM, 1.0))
        word_classes = {
            word: symbol
            for symbol, words in _FUNCTION_WORDS.items()
            for word in words.split()
        }
        word_classes |= dict.fromkeys(_QUOTE_MARKS, QUOTE)
        self._lexicon: dict[str, WeightedSymbols] = {
            word: (*_DEFAULT_SYMBOLS, weighted_symbol)
            for word, weighted_symbol in attacks.items()
        }
        self._lexicon |= {
            word: ((symbol, 1.0),) for word, symbol in word_classes.items()
        }
        self.triggers = frozenset(attacks.keys() - word_classes.keys())

    def matches(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, weight)`` for each matching clause. A quotation ends at its closing mark or a newline."""
        in_quotation = False
        for clause in _CLAUSE_PATTERN.finditer(text):
            tokens = _TOKEN_PATTERN.findall(clause[0].lower())
            if not self.triggers.isdisjoint(tokens):
                input_tokens = ['"'] * in_quotation + tokens
                if weight := self._machine.total_weight(
                    self._lexicon.get(token, _DEFAULT_SYMBOLS) for token in input_tokens
                ):
                    yield *clause.span(), weight
            quote_count = sum(map(clause[0].count, _QUOTE_MARKS))
            in_quotation = clause[0] != "\n" and in_quotation != bool(quote_count % 2)


def _build_threat_fst() -> Transducer:
    """Build an FST that tags a harm word as a threat shortly after an intent word or in an imperative.

    For example: "I will hurt you", "go hang yourself".
    """
    imperative_state = -1

    def transition(state: int, symbol: str) -> tuple[int, str, float] | None:
        if state == imperative_state:
            return (0, YOU, 1.0) if symbol == YOURSELF else None
        if symbol == HARM:
            return (0 if state else imperative_state), THREAT, 1.0
        return (
            (_INTENT_WINDOW if symbol == INTENT else max(state - 1, 0)),
            (YOU if symbol == YOURSELF else symbol),
            1.0,
        )

    return Transducer.build(
        _ALPHABET, 0, transition, lambda state: float(state != imperative_state)
    )


def _build_single_attack_fst() -> Transducer:
    """Build an FST that accepts only paths with exactly one attack, either an insult or a threat."""

    def transition(has_attack: bool, symbol: str) -> tuple[bool, str, float] | None:
        if symbol not in _ATTACK_SYMBOLS:
            return has_attack, symbol, 1.0
        return None if has_attack else (True, symbol, 1.0)

    return Transducer.build(_ALPHABET, False, transition, float)


def _build_negation_fst() -> Transducer:
    """Build an FST that down-weights an attack shortly after a negation, unless a second-person word intervenes."""

    def transition(remaining_window: int, symbol: str) -> tuple[int, str, float]:
        if symbol == NEGATION:
            return _NEGATION_WINDOW, WORD, 1.0
        weight = (
            _NEGATION_WEIGHT if remaining_window and symbol in _ATTACK_SYMBOLS else 1.0
        )
        return (0 if symbol == YOU else max(remaining_window - 1, 0)), symbol, weight

    return Transducer.build(_ALPHABET, 0, transition)


def _build_reported_speech_fst() -> Transducer:
    """Build an FST that down-weights an attack inside quotation marks or after a reporting verb."""

    def transition(speech_mode: str, symbol: str) -> tuple[str, str, float]:
        if symbol == QUOTE:
            return ("own" if speech_mode == "quoted" else "quoted"), WORD, 1.0
        if symbol == REPORT:
            return ("reported" if speech_mode == "own" else speech_mode), WORD, 1.0
        return (
            speech_mode,
            symbol,
            (
                _REPORTED_SPEECH_WEIGHT
                if speech_mode != "own" and symbol in _ATTACK_SYMBOLS
                else 1.0
            ),
        )

    return Transducer.build(_ALPHABET, "own", transition)


def _build_target_fst() -> Transducer:
    """Build an FST that weights the attack by the most direct target in its clause."""

    def transition(state: tuple, symbol: str) -> tuple[tuple, str, float]:
        attack, target = state
        if symbol in (YOU, OTHERS) and target != YOU:
            target = symbol
        return (symbol if symbol in _ATTACK_SYMBOLS else attack, target), symbol, 1.0

    return Transducer.build(
        _ALPHABET,
        (INSULT, None),
        transition,
        lambda state: _TARGET_WEIGHTS[state[0]][state[1]],
    )
