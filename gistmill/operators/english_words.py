"""Common English words whose base forms cannot be derived by rule, or that a small corpus might not confirm."""

# Inflected forms of irregular verbs and nouns, keyed by lemma. Ambiguous forms (saw, left, found) are omitted.
IRREGULAR_FORMS = {
    "analysis": "analyses",
    "be": "am are been being is was were",
    "become": "became",
    "begin": "began begun",
    "break": "broke broken",
    "bring": "brought",
    "build": "built",
    "buy": "bought",
    "catch": "caught",
    "child": "children",
    "choose": "chose chosen",
    "come": "came",
    "crisis": "crises",
    "criterion": "criteria",
    "do": "did does doing done",
    "draw": "drawn drew",
    "drive": "driven drove",
    "eat": "ate eaten",
    "fall": "fallen fell",
    "feel": "felt",
    "fight": "fought",
    "fly": "flew flown",
    "foot": "feet",
    "free": "freed",
    "get": "got gotten",
    "give": "gave given",
    "go": "goes going gone went",
    "goose": "geese",
    "grow": "grew grown",
    "half": "halves",
    "have": "had has having",
    "hear": "heard",
    "hold": "held",
    "keep": "kept",
    "know": "knew known",
    "lead": "led",
    "lose": "lost",
    "make": "made",
    "man": "men",
    "mean": "meant",
    "meet": "met",
    "mouse": "mice",
    "pay": "paid",
    "phenomenon": "phenomena",
    "run": "ran",
    "say": "said",
    "see": "seen",
    "seek": "sought",
    "sell": "sold",
    "send": "sent",
    "shelf": "shelves",
    "show": "shown",
    "sing": "sang sung",
    "sit": "sat",
    "speak": "spoke spoken",
    "spend": "spent",
    "stand": "stood",
    "take": "taken took",
    "teach": "taught",
    "tell": "told",
    "throw": "threw thrown",
    "tooth": "teeth",
    "wear": "wore worn",
    "win": "won",
    "woman": "women",
    "write": "written wrote",
}

# Base forms accepted regardless of the corpus: frequent verbs, and nouns with ambiguous plurals.
BASE_WORDS = """
    add agree allow announce appear appoint base become begin believe build call carry change close come complete
    consider consist contain continue create describe design develop die direct elect end establish feature follow
    form found give help include increase introduce involve join lie live locate make marry move name occur open
    operate play produce provide publish receive record refer release remain replace require return run serve sing
    start stop study take try use visit win work write
    box bus cache calf church city gas hero horse house knife movie potato prize shoe size story virus wife wolf
""".split()

# Words and proper nouns that only look inflected, and whose apparent base form is also a valid word.
UNINFLECTED_WORDS = """
    always anything besides during everything hers its nothing ours ourselves perhaps something sometimes theirs
    themselves towards whereas yours yourselves
    athletics atlas bias canvas ceiling chaos diabetes economics electronics evening hundred lens mathematics morning
    naked news physics politics pudding sacred series sibling species
    alfred andes angeles arkansas athens bahamas beijing brussels carlos charles christmas dallas douglas hughes james
    jones kansas lucas moses naples netherlands nicholas orleans philippines texas thomas vegas viking wales williams
    wyoming
""".split()
