"""Synthetic labelled lines for training the secret tagger. All credentials are randomly generated."""

import random
import string
import uuid

Span = tuple[int, int]
Example = tuple[str, list[Span]]

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_URL_SAFE = _BASE62 + "-_"

# API key prefixes used by common services.
_KEY_PREFIXES = (
    """ghp_ gho_ github_pat_ glpat- sk- sk-proj- sk_live_ sk_test_ rk_live_ xoxb- xoxp-
    AIza hf_ npm_ pypi- SG. ya29.""".split()
)

# Names of settings that hold secrets, and of those whose values only resemble secrets.
_SECRET_NAMES = (
    """password passwd pwd passphrase secret token api_key apikey access_key secret_key
    private_key client_secret auth auth_token access_token db_pass credential credentials
    aws_secret_access_key signing_key""".split()
)
_HARMLESS_NAMES = (
    """id uuid request_id trace_id commit revision sha1 sha256 md5 checksum digest
    etag hash build version path file name color user host""".split()
)

_ASSIGNMENTS = (
    "{name}={}",
    "export {name}={}",
    "{name} = {}",
    '{name} = "{}"',
    "{name} = '{}';",
    "{name}: {}",
    '"{name}": "{}",',
    "'{name}' => '{}',",
    '{name} := "{}"',
    "<{name}>{}</{name}>",
    "--{name} {}",
    'set("{name}", "{}")',
    "the {name} is {}",
    "my {name} is {}.",
    "use {name} {} to",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    '-H "X-Api-Key: {}"',
    "postgres://admin:{}@db.example.com/app",
    "https://deploy:{}@example.org",
    "mysql://root:{}@localhost:3306",
)
_SEPARATORS = (" ", " ", " ", "\n", ", ", ". ", "! ", " | ")
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "",
    "${VALUE}",
    "<your key>",
    "****",
    "[SECRET]",
    "42",
)
_WORDS = """the a of to and is in that for with required expired stored never shared reset forgotten
    success strong public session manager please enter your new this was not valid information
    configuration getElementById XMLHttpRequest responsibilities README""".split()


def generate_labelled_line(rng: random.Random) -> Example:
    """Generate a line with one secret, or a harmless line that resembles one."""
    if rng.random() < 0.5:
        return _random_harmless_line(rng), []
    template, secret = _random_secret_line(rng)
    prefix, suffix = template.split("{}")
    return prefix + secret + suffix, [(len(prefix), len(prefix) + len(secret))]


def inject_labelled_lines(context: str, rng: random.Random) -> Example:
    """Insert a few labelled lines between the words of an excerpt of harmless text."""
    words = context.split(" ") if context.strip() else rng.choices(_WORDS, k=40)
    position = rng.randrange(max(len(words) - 30, 1))
    text, spans = "", []
    for _ in range(rng.choice((1, 1, 1, 2, 5))):
        num_before, num_after = (rng.choice((0, 3, 12)) for _ in range(2))
        line, secret_spans = generate_labelled_line(rng)
        text += " ".join(words[position : position + num_before])
        text += rng.choice(" \n") if num_before else ""
        spans += [(len(text) + start, len(text) + end) for start, end in secret_spans]
        position += num_before + num_after
        text += (
            line
            + rng.choice(" \n")
            + " ".join(words[position - num_after : position])
            + "\n"
        )
    return text, spans


def generate_formatted_negative(context: str, rng: random.Random) -> Example:
    """Generate a negative example formatted as a heading, list, repeated phrase or divider line.

    These are rare in prose; without them the tagger never learns that a long sequence of unusual
    tokens need not be a secret.
    """
    words = [word for word in context.split() if word.isalpha()] or _WORDS
    symbols = [
        char * rng.randint(1, 4) for char in rng.choices(string.punctuation, k=9)
    ]
    numbers = [_random_string(rng, string.digits, 1, 6) for _ in range(9)]
    vocabulary = rng.choice(
        (words, words, words, symbols, numbers, [*words[:9], *symbols, *numbers])
    )
    tokens = rng.choices(
        rng.choices(vocabulary, k=rng.choice((1, 2, 20))), k=rng.randint(2, 30)
    )
    convert_case = rng.choice((str.title, str.title, str.upper, str.lower))
    return convert_case(rng.choice(_SEPARATORS).join(tokens)), []


def _random_secret_line(rng: random.Random) -> tuple[str, str]:
    """Return a random template and the secret to substitute into it."""
    style = rng.random()
    if style < 0.05:
        label = rng.choice(("", "RSA ", "EC ", "OPENSSH ")) + "PRIVATE KEY"
        lines = [_random_string(rng, _BASE64, 64, 70) for _ in range(rng.randint(1, 4))]
        body = "\n".join(
            [*lines, _random_string(rng, _BASE64, 8, 60) + rng.choice(("", "=", "=="))]
        )
        return f"-----BEGIN {label}-----\n{{}}\n-----END {label}-----", body
    if style < 0.3:
        return rng.choice(
            ("{}", "{}", '"{}"', "{},", "{}.", "({})")
        ), _random_recognisable_key(rng)
    secret = rng.choice(
        (
            _random_recognisable_key,
            _random_opaque_value,
            _random_opaque_value,
            _random_password,
            _random_password,
        )
    )(rng)
    return (
        rng.choice(_SECRET_TEMPLATES)
        if style < 0.45
        else _random_assignment(rng, _SECRET_NAMES)
    ), secret


def _random_harmless_line(rng: random.Random) -> str:
    style = rng.random()
    if style < 0.3:
        value = rng.choice(
            (_random_identifier, _random_identifier, _random_ordinary_value)
        )(rng)
        return _random_assignment(rng, _HARMLESS_NAMES).format(value)
    if style < 0.4:
        return _random_assignment(rng, _SECRET_NAMES).format(rng.choice(_PLACEHOLDERS))
    if style < 0.6:
        words = [*rng.choices(_WORDS, k=2), rng.choice(("key", *_SECRET_NAMES))]
        return (
            " ".join([*words, *rng.choice(([], ["is"])), *rng.choices(_WORDS, k=3)])
            + "."
        )
    return _random_ordinary_value(rng)


def _random_assignment(rng: random.Random, names: list[str]) -> str:
    name = rng.choice(("", "", "", "app_", "db_", "service_")) + rng.choice(names)
    camel_case = name[0] + name.title().replace("_", "")[1:]
    name_variant = rng.choice(
        (name, name, name.upper(), name.replace("_", "-"), camel_case)
    )
    return rng.choice(_ASSIGNMENTS).replace("{name}", name_variant)


def _random_recognisable_key(rng: random.Random) -> str:
    """Generate a secret that is identifiable from its format alone."""
    style = rng.random()
    if style < 0.2:
        return ".".join(
            prefix + _random_string(rng, _URL_SAFE, 20, 50)
            for prefix in ("eyJ", "eyJ", "")
        )
    if style < 0.35:
        return _random_string(rng, rng.choice((_BASE62, _BASE64)), 32, 64)
    account = rng.choice(("", "", "", _random_string(rng, string.digits, 10, 12) + "-"))
    body = _random_string(rng, rng.choice((_BASE62, _BASE62, _URL_SAFE)), 20, 48)
    return rng.choice(_KEY_PREFIXES) + account + body


def _random_opaque_value(rng: random.Random) -> str:
    alphabets = (_BASE62, _URL_SAFE, _BASE62.lower(), _BASE62.upper())
    padded = _random_string(rng, _BASE64, 18, 60) + rng.choice(("=", "=="))
    return rng.choice(
        (
            padded,
            _random_identifier(rng),
            _random_string(rng, rng.choice(alphabets), 12, 40),
        )
    )


def _random_password(rng: random.Random) -> str:
    word = _random_string(rng, "aeioubcdhlmnprstw", 4, 9)
    password = rng.choice((word, word.title())) + rng.choice(
        ("", "", "!", "#", "_", "&")
    )
    password += _random_string(rng, string.digits, 1, 4) + rng.choice(
        ("", "", "!", "$")
    )
    return rng.choice((password, _random_string(rng, _BASE62 + "!#$%&*@", 8, 18)))


def _random_identifier(rng: random.Random) -> str:
    digest = "".join(rng.choices(_HEX, k=rng.choice((12, 16, 20, 32, 40, 64))))
    return rng.choice(
        (digest, digest, digest.upper(), str(uuid.UUID(int=rng.getrandbits(128))))
    )


def _random_ordinary_value(rng: random.Random) -> str:
    def digits(count: int) -> str:
        return _random_string(rng, string.digits, count, count)

    word, other_word = rng.choices(_WORDS, k=2)
    values = (
        digits(rng.randint(1, 19)),
        f"20{digits(2)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
        f"v{digits(1)}.{digits(2)}.{digits(1)}-rc{digits(1)}",
        ".".join(str(rng.randrange(256)) for _ in range(4)),
        f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}",
        f"{word}.{digits(2)}@{other_word}{digits(1)}.example.org",
        f"https://www.example.com/{word}/{digits(4)}/{other_word}-{word}.html?page={digits(1)}",
        f"/usr/lib/python3.{digits(2)}/{word}_{other_word}/x86_64/{word}{digits(1)}.txt",
        f"{word}{other_word.title()}To{word.title()}{rng.choice(('', '2', '64'))}()",
        str(uuid.UUID(int=rng.getrandbits(128))),
    )
    value = rng.choice(values)
    return value.upper() if rng.random() < 0.1 else value


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
