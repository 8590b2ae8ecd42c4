"""Pattern grammar for toxicity detection: word classes and five transducers composed into one state machine.

The first two rewrite insults and threats as matches. The others adjust a match's weight by its context in the clause.
Weights are log odds and are added to the log odds of the matched word.
"""

from __future__ import annotations

from enum import IntEnum

from officine.llm.transducers import TransducerCascade, Transducer

Symbol = IntEnum(
    "Symbol",
    "OTHER END INSULT INTENSIFIER VIOLENCE INTENT TARGET NEGATION CONTRAST REPORT QUOTE MATCH",
    start=0,
)

# Seed lexicon of common English, French, German and Spanish words for each class. Training adds further insults.
WORDS = {
    Symbol.INSULT: """
        asshole bastard bitch clown coward cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless
        abruti connard connasse crétin débile imbécile minable ordure salaud salope
        abschaum arschloch dumm dummkopf mistkerl trottel versager vollidiot
        basura cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo""",
    Symbol.INTENSIFIER: """
        absolute bloody complete fucking such total utter espèce putain verdammter völliger maldita maldito""",
    Symbol.VIOLENCE: """
        beat destroy hurt kill murder punch shoot stab strangle buter frapper tuer égorger
        erschießen töten umbringen verprügeln golpear matar matarte mataré""",
    Symbol.INTENT: "going gonna ll shall will allons vais werde werden vamos voy",
    Symbol.TARGET: "u you your yourself yourselves t te toi tu vous dein deine dich dir du euch eres tú usted",
    Symbol.NEGATION: "cannot never no nobody nor not jamais pas kein keine nicht nie niemals jamás nunca",
    Symbol.CONTRAST: ", but however yet mais aber sondern pero sino",
    Symbol.REPORT: """
        alleged called claimed posted quoted said says shouted wrote
        crié disait dit traité écrit nannte rief sagte schrieb dijo escribió gritó llamó""",
    Symbol.QUOTE: '"',
}

INTENSIFIED = 1.0
INTENDED = 3.0
AIMED = 2.5
NEGATED = -7.0
REPORTED = -7.0


def _build_cue_transducer(
    cue: Symbol, window_size: int, trigger: Symbol, weight: float
) -> Transducer:
    """Build a transducer that rewrites `trigger` as a match, adding `weight` within `window_size` words after `cue`.

    The state is the number of words remaining in the window.
    """

    def transition(remaining, symbol):
        next_state = (
            window_size
            if symbol == cue
            else 0 if symbol == Symbol.CONTRAST else max(remaining - 1, 0)
        )
        return (
            (next_state, Symbol.MATCH, weight * (remaining > 0))
            if symbol == trigger
            else (next_state, symbol, 0.0)
        )

    return Transducer(0, transition)


def _target_arc(state, symbol):
    """Add the `AIMED` weight to a match with a target up to six words before it or, failing that, two after it."""
    target_window, match_window = state
    if symbol == Symbol.TARGET:
        return (6, 0), symbol, AIMED * (match_window > 0)
    if symbol == Symbol.MATCH:
        return (
            (target_window, 0 if target_window else 2),
            symbol,
            AIMED * (target_window > 0),
        )
    return (max(target_window - 1, 0), max(match_window - 1, 0)), symbol, 0.0


def _speech_arc(voice, symbol):
    """Down-weight matches inside quotation marks, or after a reporting verb until a contrast word or comma."""
    if symbol == Symbol.QUOTE:
        voice = "own" if voice == "quoted" else "quoted"
    elif voice != "quoted" and symbol in (Symbol.REPORT, Symbol.CONTRAST):
        voice = "reported" if symbol == Symbol.REPORT else "own"
    return voice, symbol, REPORTED * (symbol == Symbol.MATCH and voice != "own")


INSULT = _build_cue_transducer(Symbol.INTENSIFIER, 2, Symbol.INSULT, INTENSIFIED)
THREAT = _build_cue_transducer(Symbol.INTENT, 3, Symbol.VIOLENCE, INTENDED)
TARGET = Transducer((0, 0), _target_arc)
NEGATION = _build_cue_transducer(Symbol.NEGATION, 4, Symbol.MATCH, NEGATED)
REPORTED_SPEECH = Transducer("own", _speech_arc)

GRAMMAR = TransducerCascade(
    [INSULT, THREAT, TARGET, NEGATION, REPORTED_SPEECH], len(Symbol)
)


def match_log_odds(symbols: list[int], word_log_odds: list[float]) -> list[float]:
    """Return the log odds of each match in a clause."""
    matches = []
    for (output_symbol, weight), base_log_odds in zip(
        GRAMMAR.run(symbols), word_log_odds
    ):
        if output_symbol == Symbol.MATCH:
            matches.append(base_log_odds + weight)
        elif weight:
            matches[-1] += weight
    return matches
