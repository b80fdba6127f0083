"""Phrases and notice templates used for license detection."""

# Phrases that name a license explicitly, mapped to its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences from the published texts and standard notices of common licenses, keyed by label.
TEMPLATES = {
    "agpl": (
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "Licensed under CC BY",
        "Licensed under a Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "Licensed under a Creative Commons Attribution-NonCommercial License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "Licensed under a Creative Commons Attribution-NoDerivatives License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA",
        "Licensed under a Creative Commons Attribution-ShareAlike License",
    ),
    "cc0": ("CC0 1.0 Universal Public Domain Dedication",),
    "gpl": (
        "Licensed under the GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "mit": (
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
