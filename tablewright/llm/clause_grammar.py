"""Weighted finite-state grammar for detecting abusive clauses, composed from five small transducers.

Each transducer consumes one symbol per token and emits one weighted symbol. The first two detect attacks, and the
others weight them by context. Composition multiplies the weights and produces a single transition table.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce


class Symbol(IntEnum):
    """A token's category in the grammar. ``ATTACK`` is only emitted by the grammar itself."""

    WORD = 0
    FILLER = 1
    INTENSIFIER = 2
    INSULT = 3
    INTENT = 4
    VIOLENCE = 5
    TARGET = 6
    NEGATION = 7
    WRITER = 8
    REPORT = 9
    QUOTE = 10
    PAUSE = 11
    STOP = 12
    ADVERB = 13
    CONJUNCTION = 14
    LINE_BREAK = 15
    ATTACK = 16


Arc = tuple[Hashable, Symbol, float]

# These symbols continue a match without contributing to it, as in "you are such an ...".
SKIPPABLE_SYMBOLS = (Symbol.ADVERB, Symbol.LINE_BREAK)
CONNECTIVES = (*SKIPPABLE_SYMBOLS, Symbol.FILLER, Symbol.INTENSIFIER, Symbol.NEGATION)


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer that starts in state 0: ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def of(
        cls, start_state: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> Transducer:
        """Build a transducer from a transition function by enumerating the states reachable from ``start_state``."""
        states, arcs = [start_state], []
        while len(arcs) < len(states):
            outgoing_arcs = [transition(states[len(arcs)], symbol) for symbol in Symbol]
            states = list(
                dict.fromkeys([*states, *(state for state, _, _ in outgoing_arcs)])
            )
            arcs.append(
                tuple(
                    (states.index(state), output, weight)
                    for state, output, weight in outgoing_arcs
                )
            )
        return cls(tuple(arcs))

    def then(self, other: Transducer) -> Transducer:
        """Compose this transducer with ``other``, which consumes its output."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return self.of((0, 0), transition)

    def run(self, symbols: Iterable[Symbol]) -> Iterator[tuple[Symbol, float]]:
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight


@dataclass(frozen=True)
class ClauseWeights:
    """Attack weight multipliers for each pattern. An unmodified insult has weight 1."""

    intensified: float = 1.25
    threat: float = 4.0
    targeted: float = 2.0
    negated: float = 0.05
    reported: float = 0.1

    def grammar(self) -> Transducer:
        transducers = [
            Transducer.of(False, self._insult),
            Transducer.of("opening", self._threat),
            Transducer.of("unaimed", self._target),
            Transducer.of("affirmed", self._negation),
            Transducer.of("own", self._reported_speech),
        ]
        return reduce(Transducer.then, transducers)

    def _insult(self, intensified: bool, symbol: Symbol) -> Arc:
        """Emit an attack for each insult, with a higher weight after an intensifier."""
        if symbol == Symbol.INSULT:
            return False, Symbol.ATTACK, self.intensified if intensified else 1
        return (
            symbol == Symbol.INTENSIFIER
            or intensified
            and symbol in (*SKIPPABLE_SYMBOLS, Symbol.FILLER),
            symbol,
            1,
        )

    def _threat(self, state: str, symbol: Symbol) -> Arc:
        """Emit an attack for a violent intent or command followed by a person. "Kill the process" does not match.

        Intent extends to verbs joined by a conjunction, and a command can start on any new line.
        """
        if state == "violent" and symbol == Symbol.TARGET:
            return "idle", Symbol.ATTACK, self.threat
        if symbol in (Symbol.STOP, Symbol.PAUSE, Symbol.QUOTE) or (state, symbol) == (
            "idle",
            Symbol.LINE_BREAK,
        ):
            return "opening", symbol, 1
        if symbol == Symbol.INTENT or (state, symbol) == (
            "intended",
            Symbol.CONJUNCTION,
        ):
            return "intending", symbol, 1
        if symbol == Symbol.VIOLENCE and state not in ("idle", "intended"):
            return "violent", symbol, 1
        if symbol in CONNECTIVES or symbol == Symbol.CONJUNCTION:
            return state, symbol, 1
        return "idle" if state in ("idle", "opening") else "intended", symbol, 1

    def _target(self, state: str, symbol: Symbol) -> Arc:
        """Upweight attacks that target a person."""
        if symbol == Symbol.ATTACK:
            return state, symbol, self.targeted if state == "aimed" else 1
        if symbol == Symbol.TARGET:
            return "aimed", symbol, 1
        return state if symbol in CONNECTIVES else "unaimed", symbol, 1

    def _negation(self, state: str, symbol: Symbol) -> Arc:
        """Downweight negated attacks. Negation scope ends at the next ordinary word, punctuation or second negation.

        The scope also covers a violent verb joined to the negated verb by a conjunction: "never find and hurt you".
        """
        if symbol == Symbol.NEGATION:
            return "affirmed" if state == "negated" else "negated", symbol, 1
        if state == "affirmed" or symbol in (Symbol.WRITER, Symbol.PAUSE, Symbol.STOP):
            return "affirmed", symbol, 1
        if (
            symbol == Symbol.CONJUNCTION
            or state == "joined"
            and symbol in SKIPPABLE_SYMBOLS
        ):
            return "joined", symbol, 1
        if (
            state == "negated"
            and symbol != Symbol.WORD
            or (state, symbol) == ("joined", Symbol.VIOLENCE)
        ):
            return "negated", symbol, self.negated if symbol == Symbol.ATTACK else 1
        return "affirmed" if symbol == Symbol.INTENT else "lapsed", symbol, 1

    def _reported_speech(self, state: str, symbol: Symbol) -> Arc:
        """Downweight attacks after a reporting verb, until the end of the sentence or the quotation it introduces.

        This does not apply when the subject is "I" or "we", since the words are then the writer's own.
        """
        if state == "after writer":
            return (
                (
                    state
                    if symbol in (Symbol.WRITER, Symbol.INTENSIFIER, *SKIPPABLE_SYMBOLS)
                    else "own"
                ),
                symbol,
                1,
            )
        weight = self.reported if state != "own" and symbol == Symbol.ATTACK else 1
        transitions = {
            ("own", Symbol.WRITER): "after writer",
            ("own", Symbol.REPORT): "reporting",
            ("reporting", Symbol.STOP): "own",
            ("reporting", Symbol.QUOTE): "quoting",
            ("quoting", Symbol.QUOTE): "own",
        }
        return transitions.get((state, symbol), state), symbol, weight


# English lexicon by token category. Corpus-specific and language-specific insults are learned from labels.
ENGLISH_WORDS = {
    Symbol.FILLER: "a all am an are be been being is that the to was were",
    Symbol.ADVERB: "already also always even ever had have just once only really simply still",
    Symbol.CONJUNCTION: "and or then",
    Symbol.INTENSIFIER: "absolute absolutely complete completely so such total totally utter utterly very",
    Symbol.INSULT: "asshole bastard bitch cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum scumbag stupid worthless",
    Symbol.INTENT: "going gonna i'd i'll must shall should wanna want we'll will would",
    Symbol.VIOLENCE: "choke hurt kill murder punch shoot stab strangle torture",
    Symbol.TARGET: "he he's her him she she's them they they're you you're your yourself yourselves",
    Symbol.NEGATION: "ain't aren't can't didn't doesn't don't hardly isn't never no nobody not wasn't weren't won't "
    "wouldn't",
    Symbol.WRITER: "i i've we we've",
    Symbol.REPORT: "alleged called claimed claims quoted reported said says shouted told tweeted writes wrote yelled",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.STOP: ". ! ? ; but however",
    Symbol.LINE_BREAK: "\n",
}
