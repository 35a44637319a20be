"""Abuse detection grammar: a word-class lexicon and a composition of six weighted transducers.

Each accepting path selects one insult or threat in a clause and weights it by its context.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from threatflow.llm.transducers import Arc, Transducer

# Word classes. The transducers rewrite some of them to ABUSE and THREAT, and those to ATTACK.
WORD = "word"
FILLER = "filler"
PAUSE = "pause"
QUOTE = "quote"
INSULT = "insult"
BOOSTER = "booster"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
POSSESSIVE = "possessive"
KIN = "kin"
DENIAL = "denial"
SPEAKER = "speaker"
PASSIVE = "passive"
ABUSE = "abuse"
THREAT = "threat"
ATTACK = "attack"

# Common English, German, French and Spanish words by class. More insults are derived from labels.
_WORDS_BY_CLASS = {
    INSULT: """
        asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak
        idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid
        trash vermin worthless
        abschaum arschloch depp dummkopf trottel versager vollidiot
        abruti connard connasse crétin imbécile ordure salaud
        cabrón escoria estúpida estúpido gilipollas idiota imbécil
    """,
    VIOLENCE: """
        hang hurt kill murder punch shoot stab strangle
        erschießen töten umbringen
        frapper tuer égorger
        golpear matar mataré
    """,
    INTENT: """
        go gonna going i'll shall we'll will
        werde werden
        allons vais
        vamos voy
    """,
    TARGET: """
        u you you're yourself yourselves
        dich dir du euch
        te toi tu vous
        eres sois tú usted
    """,
    POSSESSIVE: """
        ur your
        dein deine deinen euer eure
        ta tes ton votre vos
        tus
    """,
    KIN: """
        brother children dad daughter face family father husband kids mom mother sister son wife
        familie frau kinder mutter vater
        enfants famille femme mère père
        familia hijos madre padre
    """,
    DENIAL: "no kein keine",
    SPEAKER: "i i've we we've ich wir j'ai je nous nosotros yo",
    PASSIVE: "am are been being got was were",
    NEGATION: """
        ain't aren't can't didn't doesn't don't isn't never nobody not wasn't won't wouldn't
        nicht nie niemals
        jamais pas
        jamás nunca
    """,
    REPORT: """
        accused alleged called claimed quoted reported said says shouted told tweeted wrote
        nannte sagte schrieb
        disait dit traité
        dijo escribió llamó
    """,
    BOOSTER: """
        absolute bloody complete damn fucking really so such total totally utter very
        verdammter
        sale vraiment
        maldito muy
    """,
    FILLER: """
        a all already an be bunch ever is just of piece the think to
        bist ein eine ist seid
        es est un une êtes
        una
    """,
    PAUSE: ",",
    QUOTE: '"',
}
WORD_CLASSES = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}
CLASSES = (WORD, *_WORDS_BY_CLASS, ABUSE, THREAT, ATTACK)
# Function words can appear between an attack and its modifiers without ending their scope.
_FUNCTION_WORD_CLASSES = (FILLER, SPEAKER, PASSIVE)

# Multipliers applied to the weight of an attack's head word.
_BOOSTER_WEIGHT = 1.5
_NO_INTENT_WEIGHT = 0.25
_TARGETED_WEIGHTS = {ABUSE: 3.0, THREAT: 5.0}
_UNTARGETED_WEIGHTS = {ABUSE: 1.0, THREAT: 0.0}
_POSSESSIVE_WEIGHT = 0.1
_NEGATED_WEIGHT = 0.05
_REPORTED_WEIGHT = 0.1
_QUOTED_WEIGHT = 0.3


def build_grammar() -> Transducer:
    """Build a transducer that reads a clause's word classes and emits one ``ATTACK`` per path."""
    return reduce(
        Transducer.compose,
        [
            Transducer.from_rule(CLASSES, False, _insult_arcs),
            Transducer.from_rule(CLASSES, False, _threat),
            Transducer.from_rule(
                CLASSES, WORD, _possessive_arcs, _possessive_final_weight
            ),
            Transducer.from_rule(CLASSES, WORD, _target_arcs, _target_final_weight),
            Transducer.from_rule(CLASSES, WORD, _negation_arcs),
            Transducer.from_rule(CLASSES, (WORD, False), _reported_speech_arcs),
        ],
    )


def _insult_arcs(is_boosted: bool, symbol: str) -> Iterator[Arc]:
    """Optionally tag an insult as ``ABUSE``, weighted higher after a booster ("utter moron")."""
    if symbol == INSULT:
        yield Arc(ABUSE, False, _BOOSTER_WEIGHT if is_boosted else 1.0)
    yield Arc(FILLER if symbol in (INSULT, BOOSTER) else symbol, symbol == BOOSTER)


def _threat(has_intent: bool, symbol: str) -> Iterator[Arc]:
    """Optionally tag a violent verb as ``THREAT``, at full weight with intent ("going to hurt")."""
    if symbol == VIOLENCE:
        yield Arc(THREAT, False, 1.0 if has_intent else _NO_INTENT_WEIGHT)
        yield Arc(WORD, False)
    elif symbol == INTENT:
        yield Arc(FILLER, True)
    else:
        yield Arc(
            symbol,
            has_intent
            and symbol in (*_FUNCTION_WORD_CLASSES, NEGATION, TARGET, POSSESSIVE, KIN),
        )


def _possessive_arcs(last: str, symbol: str) -> Iterator[Arc]:
    """Tag a ``KIN`` word that follows a possessive as ``TARGET`` ("your stupid mother").

    Abuse that refers to belongings ("your trash") is down-weighted instead. The state is
    ``POSSESSIVE`` after a possessive, and ``ABUSE`` once an abusive word has followed it.
    """
    if last != WORD and symbol == KIN:
        yield Arc(TARGET, WORD)
    elif last != WORD and symbol == ABUSE:
        yield Arc(ABUSE, ABUSE)
    elif last != WORD and symbol == FILLER:
        yield Arc(FILLER, last)
    else:
        output_symbol = {POSSESSIVE: FILLER, KIN: WORD}.get(symbol, symbol)
        yield Arc(
            output_symbol,
            POSSESSIVE if symbol == POSSESSIVE else WORD,
            _possessive_final_weight(last),
        )


def _possessive_final_weight(last: str) -> float:
    return _POSSESSIVE_WEIGHT if last == ABUSE else 1.0


def _target_arcs(last: str, symbol: str) -> Iterator[Arc]:
    """Accept exactly one attack and weight it by whether it has an adjacent target.

    The state tracks the last relevant symbol: ``WORD``, ``TARGET``, ``ABUSE`` or ``THREAT`` while
    the target is unresolved, or ``ATTACK`` once the attack is complete.
    """
    if symbol in _TARGETED_WEIGHTS:
        if last == TARGET:
            yield Arc(ATTACK, ATTACK, _TARGETED_WEIGHTS[symbol])
        elif last == WORD:
            yield Arc(ATTACK, symbol)
    elif last == ATTACK or symbol in (*_FUNCTION_WORD_CLASSES, NEGATION, DENIAL):
        yield Arc(symbol, last)
    elif last in _TARGETED_WEIGHTS:
        yield Arc(
            symbol,
            ATTACK,
            _TARGETED_WEIGHTS[last] if symbol == TARGET else _UNTARGETED_WEIGHTS[last],
        )
    else:
        yield Arc(symbol, TARGET if symbol == TARGET else WORD)


def _target_final_weight(last: str) -> float:
    return 1.0 if last == ATTACK else _UNTARGETED_WEIGHTS.get(last, 0.0)


def _negation_arcs(last: str, symbol: str) -> Iterator[Arc]:
    """A negation reaches across small words to the attack: "I don't think you are a fool".

    A denial reaches only the next word, so it holds in "you are no fool" but not in "no you fool".
    """
    extends_scope = last == NEGATION and symbol in (*_FUNCTION_WORD_CLASSES, TARGET)
    next_state = (
        symbol if symbol in (NEGATION, DENIAL) else last if extends_scope else WORD
    )
    yield Arc(
        symbol,
        next_state,
        _NEGATED_WEIGHT if last != WORD and symbol == ATTACK else 1.0,
    )


def _reported_speech_arcs(state: tuple[str, bool], symbol: str) -> Iterator[Arc]:
    """Down-weight attacks that follow a reporting verb or appear inside quotation marks.

    An attack after "I said" is still attributed to the speaker and keeps its full weight, unlike
    one after "I was told" or "I never said".
    """
    attribution, is_quoted = state
    is_self_attributed = attribution == ATTACK
    weight = (
        _REPORTED_WEIGHT
        if attribution == REPORT
        else _QUOTED_WEIGHT if is_quoted and not is_self_attributed else 1.0
    )
    if symbol == REPORT:
        attribution = ATTACK if attribution == SPEAKER else REPORT
    elif attribution in (WORD, SPEAKER):
        attribution = (
            SPEAKER if symbol == SPEAKER else attribution if symbol == FILLER else WORD
        )
    yield Arc(
        symbol,
        (attribution, is_quoted != (symbol == QUOTE)),
        weight if symbol == ATTACK else 1.0,
    )
