"""A light, regex-based French stemmer for case- and accent-folded tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verb suffixes after removing a trailing "s": an optional tense marker plus a person ending, or a bare form.
_TENSE_INFIX = r"(?:e|er|ir|iss)"
_VERB_SUFFIX = rf"{_TENSE_INFIX}?(?:aient|ait|ai|iez|ez|ante|ant)|{_TENSE_INFIX}(?:ont|ent)|[ei]ra|ee|er|ire?|ie|ite?|[aei]"
_DERIVATIONAL_SUFFIX = r"(?:iss)?ement|at(?:ion|eur)|eur?|ier"

# Many short nouns end like verb forms (salon, maison, passion, parent), so these suffixes require a longer stem:
# five letters, four that don't end in "s", or three with two consecutive vowels.
_SHORT_STEM = r"[aeiou]{2}[^s]|.[aeou]{2}"
_PLURAL_VERB_PATTERN = rf"^(.{{5,}}?|...[^si]|{_SHORT_STEM})(?<!i)i?on$|^(.{{4,}}|{_SHORT_STEM})(?<!ai)ent$"

# Applied in order. Each rule leaves at least three characters, so short words are unchanged.
_STEMMING_RULES = (
    # Convert plural to singular: journaux, chansons, jeux.
    (r"(?<=.[^e])aux$", "al"),
    (r"(?<=...)[sx]$", ""),
    # Normalise feminine and masculine forms: actrice, culturelle, francaise, nouveau.
    (r"(?<=.t)rice$", "eur"),
    (r"(?<=..([lnt]))\1e$|(?<=..[aeiou])se$", ""),
    (r"(?<=.e)au$", "l"),
    # Map first- and third-person plurals to the second person: parlons, finissions, aiment. Skip derived words.
    (rf"(?!.{{3,}}(?:ement|ation)$)(?:{_PLURAL_VERB_PATTERN})", "$1$2ez"),
    # Strip the longest verb or derivational suffix: chantaient, finissez, chanteur, rapidement.
    (rf"^(.{{3,}}?)(?:{_VERB_SUFFIX}|{_DERIVATIONAL_SUFFIX})$", "$1"),
    # Strip residual letters found in only some forms: vendre and vendu, appelle, diffusons, premier, longue.
    (r"(?<=.[nr]d|.tt|.mp)[ru]$", ""),
    (r"(?<=..([lnt]))\1$|(?<=...)(?:s+|i?er)$|(?<=..g)u$", ""),
    # Normalise stem alternations: sportif and sportive, public and publique, blanc and blanche, travail and travaux.
    (r"(?<=..)v$", "f"),
    (r"(?<=..)c?qu$|(?<=.an)ch$", "c"),
    (r"(?<=...a)il$", "l"),
)


def stem(token: Column) -> Column:
    """Reduce regular plural, feminine and conjugated forms of a word to one stem."""
    for pattern, replacement in _STEMMING_RULES:
        token = F.regexp_replace(token, pattern, replacement)
    return token
