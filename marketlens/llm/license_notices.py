"""Wording of common license notices, as their publishers state it, and the phrases that tell each from all others."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A label, the wording that files carry, and the phrases that must all stand in a text."""

    label: str
    wording: str
    phrases: tuple[str, ...]


_NO_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)


def _gnu(label: str, name: str, version: str) -> tuple[Notice, Notice]:
    """The notice that source files carry, and the short form."""
    terms = f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License"
    wording = f"This program is free software: you can redistribute it and/or modify it {terms}, or (at your option) any later version.{_NO_WARRANTY}"
    return (
        Notice(label, wording, (f"{name} as published by the free software foundation", f"version {version} of the license")),
        Notice(label, f"This work is licensed under the {name}, version {version}", (f"{name} version {version}",)),
    )


def _creative_commons(label: str, name: str) -> Notice:
    return Notice(label, f"This work is licensed under a Creative Commons {name} 4.0 International License.", (f"creative commons {name} 4.0",))


NOTICES = (
    Notice(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
        ("apache license version 2.0",),
    ),
    Notice("mit", "Released under the MIT License.", ("mit license",)),
    Notice(
        "mit",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ("permission is hereby granted free of charge to any person obtaining a copy of this software",),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.",
        ("distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        ("redistribution and use in source and binary forms",),
    ),
    Notice(
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        ("endorse or promote products derived from this software without specific prior written permission",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute "
        "this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        ("free and unencumbered software released into the public domain",),
    ),
    Notice(
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this software for any purpose, "
        "including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
        ("including commercial applications and to alter it and redistribute it freely",),
    ),
    Notice(
        "bsl-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered "
        "by this license",
        ("any person or organization obtaining a copy of the software and accompanying documentation",),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can "
        "obtain one at http://mozilla.org/MPL/2.0/.",
        ("mozilla public license v 2.0",),
    ),
    *_gnu("gpl-2.0", "GNU General Public License", "2"),
    *_gnu("gpl-3.0", "GNU General Public License", "3"),
    *_gnu("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_gnu("agpl-3.0", "GNU Affero General Public License", "3"),
    _creative_commons("cc-by", "Attribution"),
    _creative_commons("cc-by-sa", "Attribution-ShareAlike"),
    _creative_commons("cc-by-nc", "Attribution-NonCommercial"),
    _creative_commons("cc-by-nd", "Attribution-NoDerivatives"),
    _creative_commons("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Notice(
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        ("waived all copyright and related or neighboring rights",),
    ),
)
