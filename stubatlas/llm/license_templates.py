"""Names and standard notices used to detect common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a licence. Matching ignores case and punctuation."""

    name: str
    label: str
    text: str
    # Phrases from the text that a match must contain verbatim.
    key_phrases: tuple[str, ...]
    # Number of words a match may extend beyond either end of the text, to allow for names, years and edits.
    slack: int = 0
    # The score of a match that contains every word of the text.
    confidence: float = 1.0


def make_mention_template(label: str, phrase: str) -> LicenseTemplate:
    """Build a template for a licence name, which must match verbatim and is weaker evidence than a notice."""
    return LicenseTemplate(phrase, label, phrase, (phrase,), confidence=0.6)


def make_notice_template(label: str, text: str, *key_phrases: str) -> LicenseTemplate:
    return LicenseTemplate(f"{label} notice", label, text, key_phrases, slack=12)


# Maps each licence label to the phrases that name it.
_LICENSE_NAMES = {
    "mit": ("mit license", "mit licence", "spdx license identifier mit"),
    "apache": (
        "apache license",
        "apache licence",
        "apache software license",
        "spdx license identifier apache",
    ),
    "gpl": (
        "general public license",
        "general public licence",
        "gnu gpl",
        "spdx license identifier gpl",
    ),
    "lgpl": (
        "lesser general public license",
        "library general public license",
        "spdx license identifier lgpl",
    ),
    "agpl": ("affero general public license", "spdx license identifier agpl"),
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause"),
    "mpl": ("mozilla public license", "spdx license identifier mpl"),
    "epl": ("eclipse public license", "spdx license identifier epl"),
    "isc": ("isc license", "spdx license identifier isc"),
    "boost": ("boost software license",),
    "cc0": ("cc0 1 0",),
    "cc-by": (
        "cc by 3 0",
        "cc by 4 0",
        "creative commons attribution 3 0",
        "creative commons attribution 4 0",
    ),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives"),
    "all-rights-reserved": ("all rights reserved",),
}

# The opening words of the licences' public standard notices.
_NOTICES = (
    make_notice_template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        "permission is hereby granted free of charge",
        "without restriction",
    ),
    make_notice_template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "apache",
        "except in compliance with",
    ),
    *(
        make_notice_template(
            label,
            f"""is free software: you can redistribute it and/or modify it under the terms of the {name} License as
            published by the Free Software Foundation""",
            "you can redistribute it",
            name,
        )
        for label, name in (
            ("gpl", "GNU General Public"),
            ("lgpl", "GNU Lesser General Public"),
            ("agpl", "GNU Affero General Public"),
        )
    ),
    make_notice_template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice""",
        "redistribution and use in source and binary forms",
        "are permitted",
    ),
    make_notice_template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
        "subject to the terms",
        "mozilla public",
    ),
    make_notice_template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
        "with or without fee is hereby granted",
        "appear in all copies",
    ),
    make_notice_template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions""",
        "permission is granted to anyone",
        "alter it and redistribute it freely",
    ),
    make_notice_template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
        "free and unencumbered software",
        "public domain",
    ),
)

TEMPLATES = (
    *(
        make_mention_template(label, phrase)
        for label, phrases in _LICENSE_NAMES.items()
        for phrase in phrases
    ),
    *_NOTICES,
)
