"""Seed terms that are treated as insults unless labelled data indicates otherwise."""

# Common insults and abusive phrases by language. A trailing * matches one or more letters.
_INSULTS_BY_LANGUAGE = {
    "English": """
        arsehole, asshole, assholes, bastard, bastards, bitch, brainless, bullshit, cretin,
        dickhead, dimwit, disgusting, dumb, dumbass, fool, fuck, fuck*, go to hell, halfwit, idiot,
        idiot*, imbecile, jackass, jerk, kill yourself, loser, losers, moron, moron*, nitwit,
        pathetic, piss off, scum, scumbag, shit, shut up, stupid, twat, wanker, worthless
    """,
    "French": """
        abruti, abruti*, bouffon, connard, connasse, crétin, crétin*, débile, enfoiré, imbécile,
        merde, minable, ordure, pauvre type, salaud, salope, stupide, ta gueule, tocard
    """,
    "German": """
        abschaum, arschloch, bescheuert, blöd, blödmann, depp, dreckskerl, dumm, dummkopf,
        halt die klappe, halt's maul, mistkerl, scheiße, schwachkopf, trottel, versager, vollidiot
    """,
    "Spanish": """
        asqueroso, cabrón, cállate, capullo, cretino, escoria, estúpida, estúpido, gilipollas,
        imbécil, malnacido, mierda, patético, pendejo, tarado, tonta, tonto
    """,
}

COMMON_INSULTS = tuple(
    term.strip() for terms in _INSULTS_BY_LANGUAGE.values() for term in terms.split(",")
)
