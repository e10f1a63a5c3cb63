"""Wording of common licence notices, as their publishers give it."""


def gnu_header(what: str, name: str, version: str, comma: str = ";") -> str:
    """The notice that the GNU licences ask for at the top of each source file."""
    return (f"This {what} is free software{comma} you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
            "version.")


def gnu_title(name: str, version: str, year: str) -> str:
    """How the full text of a GNU licence begins."""
    return (f"GNU {name} Version {version}, {year} Copyright (C) {year.split()[-1]} Free Software Foundation, Inc. Everyone is "
            "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.")


#: Words that name a licence. A notice that has some isn't there without each of them.
NAMING_WORDS = frozenset(
    "affero apache attribution boost by cc cc0 commons creative eclipse general gnu lesser library mit mozilla nc "
    "noncommercial sa sharealike".split())

NOTICES = {
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION 1. Definitions.",
    ),
    "gpl-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        gnu_header("program", "General Public License", "2"),
        gnu_title("General Public License", "2", "June 1991"),
    ),
    "lgpl-2.0": (
        gnu_header("library", "Library General Public License", "2"),
        gnu_title("Library General Public License", "2", "June 1991"),
    ),
    "lgpl-2.1": (
        gnu_header("library", "Lesser General Public License", "2.1"),
        gnu_title("Lesser General Public License", "2.1", "February 1999"),
    ),
    "lgpl-3.0": (
        gnu_header("program", "Lesser General Public License", "3", ":"),
        gnu_title("Lesser General Public License", "3", "29 June 2007"),
    ),
    "agpl-3.0": (
        gnu_header("program", "Affero General Public License", "3", ":"),
        gnu_title("Affero General Public License", "3", "19 November 2007"),
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        gnu_header("program", "General Public License", "3", ":"),
        gnu_title("General Public License", "3", "29 June 2007"),
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "0bsd": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    "unlicense": ("This is free and unencumbered software released into the public domain.",),
    "bsl-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "epl-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
        "is available at",
    ),
    "cc0-1.0": (
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by-4.0": ("Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa-4.0": (
        "Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-4.0": (
        "Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}
