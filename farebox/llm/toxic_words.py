"""Abusive words by language, in lower case, for the toxicity measures."""

INSULTS = {
    "en": (
        "asshole bastard bitch clown coward creep cretin cunt degenerate dickhead disgusting dumb dumbass "
        "fool freak garbage idiot idiotic imbecile jerk loser lowlife moron moronic parasite pathetic pig "
        "prick psycho retard retarded scum scumbag shithead slut stupid trash ugly vermin weirdo whore worthless"
    ),
    "de": (
        "abschaum arschloch bastard blöd depp drecksau dreckskerl dumm dummkopf ekelhaft erbärmlich hure idiot "
        "idiotin miststück schlampe schwachkopf schwein trottel versager vollidiot wertlos wichser widerlich"
    ),
    "fr": (
        "abruti batard bouffon connard connasse crétin débile dégoûtant idiot idiote imbécile merdeux minable "
        "ordure pathétique pute raclure salaud salope stupide"
    ),
    "es": (
        "asqueroso basura cabrón cretino estúpida estúpido escoria gilipollas idiota imbécil inútil mierda "
        "patético payaso pendejo perdedor puta subnormal"
    ),
}
THREATS = {
    "en": "die hang hurt kill murder rape shoot stab strangle",
    "de": "erschießen stirb töten umbringen verrecken",
    "fr": "crève crever égorger tuer violer",
    "es": "matar matarte muere muérete violar",
}
SECOND_PERSON = {
    "en": "you your yours yourself u ur",
    "de": "du dich dir dein deine deiner ihr euch euer",
    "fr": "tu te toi ton ta tes vous votre vos",
    "es": "tú ti tu tus te vos usted ustedes",
}


def words_of(lists: dict[str, str]) -> frozenset[str]:
    """The words of all languages."""
    return frozenset(word for words in lists.values() for word in words.split())
