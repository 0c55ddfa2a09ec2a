"""Identity terms, grouped into classes of words that can be substituted for each other in a sentence.

Each class ends with a neutral term. A model constrained to score all terms in a class equally therefore can't
penalize a text just for mentioning an identity group.
"""

IDENTITY_CLASSES = tuple(
    tuple(words.split())
    for words in (
        "gay lesbian bisexual queer homosexual heterosexual straight transgender trans nonbinary ordinary",
        "muslim jewish christian catholic protestant hindu buddhist sikh atheist thoughtful",
        "black white asian african arab latino hispanic mexican chinese indian american european local",
        "blind deaf disabled autistic elderly young female male tall",
        "gays lesbians muslims jews christians hindus atheists asians arabs immigrants refugees women men people",
        "woman man girl boy jew immigrant refugee person",
    )
)
