"""Word lists and alphabets for detecting names and addresses and for generating surrogates."""

from collections.abc import Iterable
from typing import NamedTuple

# Unicode-aware start-of-word and end-of-word boundaries.
OPENS = r"(?<![\p{L}\p{N}])"
CLOSES = r"(?![\p{L}\p{N}])"


def build_alternation(word_lists: Iterable[str]) -> str:
    """Build a regex that matches any word in the given space-separated lists."""
    return "(?:" + "|".join(" ".join(word_lists).split()) + ")"


class NamePool(NamedTuple):
    """Common given names in one script, plus letters and endings for generating synthetic names."""

    female: str
    male: str
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    # Gender-specific surname suffixes, which surrogates preserve.
    surname_endings: str


NAME_POOLS = {
    "Latin": NamePool(
        female="Aisha Alice Amanda Amy Angela Anna Ashley Barbara Camille Carmen Catherine "
        "Charlotte Claire Deborah Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen Isabel "
        "Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria Marie "
        "Mary Melissa Michelle Monika Nancy Nathalie Nicole Olga Olivia Patricia Priya Rachel "
        "Rebecca Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula",
        male="Ahmed Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles "
        "Christopher Daniel David Edward Eric François George Hans Hassan Henry Hiroshi Ibrahim "
        "Jacques James Jason Javier John José Joseph Joshua Juan Kenneth Kevin Klaus Louis Luis "
        "Manuel Marco Matthew Michael Miguel Mohammed Muhammad Nicolas Omar Patrick Paul Pedro "
        "Peter Philippe Pierre Rahul Richard Robert Ryan Samuel Stefan Stephen Steven Thomas "
        "Timothy William Wolfgang",
        consonants="bdfghklmnprstv",
        vowels="aeiou",
        female_ending="na",
        male_ending="rd",
        surname_endings="ová ská ska ski dóttir",
    ),
    "Cyrillic": NamePool(
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_ending="на",
        male_ending="мир",
        surname_endings="ова ева ина ская ов ев ин ский",
    ),
    "Greek": NamePool(
        female="Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        male="Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
        consonants="βγδθκλμνπρστ",
        vowels="αεηιο",
        female_ending="νη",
        male_ending="νος",
        surname_endings="ος ης ας ου η α",
    ),
}

# Inclusive range of replacement letters for each script.
_LETTER_RANGES = {
    "Latin": "az",
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Arabic": "بغ",
    "Hebrew": "את",
    "Devanagari": "कन",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Han": "一亿",
    "Hangul": "가걯",
}
LETTERS = {
    script: "".join(map(chr, range(ord(first), ord(last) + 1)))
    for script, (first, last) in _LETTER_RANGES.items()
}

# Honorifics by gender.
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora Doña"
MALE_TITLES = "Mr Sir Herr Monsieur Sr Señor"
NEUTRAL_TITLES = "Dr Prof Mx"

# Some of the world's most common surnames.
SURNAMES = (
    "Adams Ali Anderson Brown Campbell Chen Clark Cohen Davies Davis Dubois Evans Fernández "
    "Ferrari Fischer Garcia García González Gonzalez Gupta Harris Hernandez Hernández Huang "
    "Hussain Ivanov Ivanova Jackson Johnson Jones Kaur Khan Kim Kowalski Kumar Lee Lewis Li Liu "
    "Lopez López Martin Martinez Martínez Meyer Miller Mitchell Moore Müller Murphy Nelson Nguyen "
    "Novak Nowak Oliveira Patel Pereira Perez Pérez Rahman Roberts Robinson Rodriguez Rodríguez "
    "Rossi Sanchez Sánchez Santos Sato Schmidt Schneider Shah Sharma Silva Singh Smith Suzuki "
    "Takahashi Tanaka Taylor Thompson Wagner Walker Wang Weber Williams Wilson Wong Wright Wu Yang "
    "Yilmaz Zhang Zhao Zhou"
)
PARTICLES = "al bin da de del der di du ibn la van von"
# Words that are capitalised at the start of a sentence or greeting but are not part of a name.
FUNCTION_WORDS = (
    "About After Also An And Are As Ask At Because Before But By Call Contact Dear Did For From "
    "Had Has Hello Her Here Hi His However If In Is It Later Meet My Not Now Of On Or Our Please "
    "She Since Thanks That The Their Then There These They This To Today Was We What When Where "
    "While Who Why With Yesterday You Your"
)
# Words that indicate a place, an organisation or a document section rather than a person.
NON_PERSON_WORDS = (
    "Act Agency Airlines Airport Annex Appendix Association Avenue Bank Center Centre Chapter City "
    "Club College Commission Committee Company Corp Corporation Council County Court Department "
    "Figure Foundation Group Hospital Hotel House Inc Institute Kingdom Library License Ltd "
    "Ministry Museum Nations News Office Party Plan Police Press Republic River Road School "
    "Section Service Services Society States Street Support Table Team Times Union University "
    "Vitamin"
)
# Context patterns that precede and follow a person's name.
NAME_LEFT_CONTEXT = (
    "according to|attn:|author:|colleague|contact|customer|dear|edited by|employee|from:|friend|"
    "hello|hi|i am|i'm|ich heiße|je m'appelle|me llamo|name is|name:|named|patient|photo by|"
    "posted by|regards,|signed|signed by|sincerely,|thanks,|written by|меня зовут"
)
NAME_RIGHT_CONTEXT = (
    r" (?:added|asked|died|explained|lives|replied|said|says|told|was born|works|writes|wrote)\b"
    r"|,? \(?(?:aged|born|née) |, (?:who |\d{1,2},|Jr\b|PhD\b)|[,:]? [<(]?[\w.+-]{1,64}@"
)

# Country codes grouped by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

# Street types, grouped by their position in an address.
STREET_AFTER_NAME = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Terrace"
STREET_AFTER_NUMBER = "rue avenue boulevard chemin allée impasse quai"
STREET_BEFORE_NAME = "Calle Avenida Paseo"
STREET_SUFFIXES = "straße strasse gasse allee weg"
