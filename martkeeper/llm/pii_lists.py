"""Gazetteers and cue words for the PII labeling functions, covering English, German, French and Spanish."""


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames.
GIVEN_NAMES = _words("""
    alejandro alice ana andreas andrew anna anne antonio barbara camille carlos carmen catherine charles christopher
    claudia daniel david elena elizabeth emily emma francisco françois hans isabel isabelle jacques james jane javier
    jean jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda lucía luis manuel maria maría
    marie mary matthew michael michel monika nathalie nicolas patricia paul pedro peter petra philippe pierre richard
    robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""")
SURNAMES = _words("""
    anderson becker bernard brown clark davis díaz doe dubois dupont durand fernández fischer garcia garcía gómez
    gonzález harris hernández hoffmann jackson johnson jones koch laurent lefebvre leroy lewis lópez martin martínez
    meyer miller moore moreau müller pérez petit richter robinson rodríguez sánchez schmidt schneider schulz smith
    taylor thompson wagner walker weber williams wilson
""")
TITLES = _words(
    "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra"
)

# Words that mark a capitalised phrase as the name of an organisation, a place or a work.
IMPERSONAL_WORDS = _words("""
    agency airport association avenue bank bridge city college committee commons company corporation council county
    department foundation gmbh group hospital hotel inc institute library licence license ltd museum park press
    public republic road school society software square states street team the university version
""")
ROLE_MAILBOXES = _words(
    "abuse admin contact hello help info noreply office postmaster sales support webmaster"
)
STREET_WORDS = tuple(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way".split()
)
TOP_LEVEL_DOMAINS = _words(
    "at be ca ch com de edu es eu fr gov io it mx net nl org uk us"
)
IBAN_COUNTRIES = _words("""
    AD AE AL AT AZ BA BE BG BH BR BY CH CR CY CZ DE DK DO EE EG ES FI FO FR GB GE GI GL GR GT HR HU IE IL IQ IS IT JO
    KW KZ LB LI LT LU LV MC MD ME MK MT MU NL NO PK PL PS PT QA RO RS SA SE SI SK SM TN TR UA VA XK
""")
# Issuer prefixes for Visa, Mastercard, American Express and Discover cards.
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
CALLING_CODES = (
    "+1",
    "+31",
    "+32",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
)

_MAIL_CUES = _words("contact courriel correo email mail reach write")
_PHONE_CUES = _words(
    "call cell fax mobile móvil phone tel telefon teléfono téléphone telephone whatsapp"
)
_CARD_CUES = _words("amex card carte credit karte kreditkarte mastercard tarjeta visa")
_IP_CUES = _words("address client connected ip ipv login user visitor")

# Cue words that typically precede each kind of PII, and negative cues that indicate a false positive.
CUES = {
    "email": _MAIL_CUES,
    "spelled_email": _MAIL_CUES,
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "card": _CARD_CUES,
    "mistyped_card": _CARD_CUES,
    "ip": _IP_CUES,
    "ipv6": _IP_CUES,
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account compte cuenta iban konto transfer"),
    "birth_date": _words(
        "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
    ),
    "address": _words("address deliver live lives living moved resides ship"),
    "name": TITLES
    | _words(
        "author contact customer dear name named nom nombre patient regards signed sincerely"
    ),
}
NEGATIVE_CUES = _words(
    "build invoice isbn model order part published release released serial sku ticket version"
)
