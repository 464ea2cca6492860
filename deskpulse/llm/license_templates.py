"""Reference text templates used to detect licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that assigns ``label`` to any document that matches it.

    A template with a ``key`` is a *notice*: the key words are required, and the rest is fuzzy matched.
    A template without a key is a *phrase*, which requires an exact word-for-word match.
    """

    label: str
    text: str
    key: str | None = None


PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Standard notices and opening clauses of common public licenses.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        key="free of charge",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0",
        key="Apache License, Version 2",
    ),
    LicenseTemplate(
        "apache-2",
        "www.apache.org/licenses/LICENSE-2.0",
        key="apache.org/licenses/LICENSE-2",
    ),
    LicenseTemplate(
        "gpl-2",
        "under the GNU General Public License, version 2",
        key="GNU General Public License, version 2",
    ),
    LicenseTemplate(
        "gpl-3",
        "under the GNU General Public License, version 3",
        key="GNU General Public License, version 3",
    ),
    LicenseTemplate(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation",
        key="GNU General Public",
    ),
    LicenseTemplate(
        "lgpl", "the GNU Lesser General Public License", key="Lesser General Public"
    ),
    LicenseTemplate(
        "agpl", "the GNU Affero General Public License", key="Affero General Public"
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        key="source and binary",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
        key="with or without fee",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        key="Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        key="free and unencumbered",
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        key="Commons Attribution 4",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        key="Commons Attribution-ShareAlike",
    ),
    LicenseTemplate("cc-by-sa", "under CC BY-SA", key="CC BY-SA"),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        key="Commons Attribution-NonCommercial",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", key="CC0 1.0"),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", key="All rights reserved"
    ),
)
