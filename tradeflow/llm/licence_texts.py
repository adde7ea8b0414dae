"""Public licences by family: their names and the texts that files and pages carry."""

#: Official names, short names and SPDX identifiers.
NAMES = {
    "apache": ("Apache License, Version 2.0", "Apache License 2.0", "Apache Software License", "Apache-2.0", "Apache 2.0 license"),
    "bsd": (
        "BSD 3-Clause License", "BSD 2-Clause License", "New BSD License", "Simplified BSD License", "BSD-style license",
        "BSD license", "BSD-3-Clause", "BSD-2-Clause",
    ),
    "cc": (
        "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "Creative Commons license", "CC BY 4.0", "CC BY-SA 3.0",
        "CC BY-NC-ND 4.0", "CC BY-NC-SA 2.5", "CC0 1.0 Universal", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    ),
    "gpl": (
        "GNU General Public License", "GNU General Public License v2.0", "GNU Lesser General Public License v2.1",
        "GNU Affero General Public License v3.0", "GNU GPL version 2 or later", "GPLv3", "GPLv2", "LGPLv3", "AGPLv3",
        "GPL-3.0-or-later", "GPL-2.0-only", "LGPL-2.1-or-later", "AGPL-3.0-only",
    ),
    "mit": ("MIT License", "The MIT License (MIT)", "Expat License", "MIT"),
    "unknown": (
        "Mozilla Public License 2.0", "MPL-2.0", "ISC License", "Eclipse Public License 2.0", "EPL-2.0", "The Unlicense",
        "SIL Open Font License 1.1", "Python Software Foundation License", "PostgreSQL License", "proprietary license",
        "custom license", "commercial license agreement", "European Union Public Licence 1.2", "Microsoft Public License",
    ),
}

#: Licences of no family that no model learns from: they tell how sure a family has to be.
OTHERS = (
    "Boost Software License 1.0", "zlib License", "Artistic License 2.0", "Common Development and Distribution License 1.1",
    "Open Database License", "Academic Free License v3.0", "Q Public License", "LaTeX Project Public License", "Ruby License",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying"
    " documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the"
    " Software, and to prepare derivative works of the Software",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for"
    " any damages arising from the use of this software.",
)

#: Paragraphs of licence texts and of the notices that the licences recommend.
TEXTS = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the"
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
        " \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the"
        " specific language governing permissions and limitations under the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission.",
    ),
    "cc": (
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons,"
        " PO Box 1866, Mountain View, CA 94042, USA.",
        "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty"
        " of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see"
        " <https://www.gnu.org/licenses/>.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "unknown": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"
        " with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,"
        " compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is"
        " available at https://www.eclipse.org/legal/epl-2.0/",
        "All rights reserved. No part of this work may be reproduced without the written permission of the publisher.",
        "This software is licensed, not sold. Its use is subject to the license agreement of the vendor.",
    ),
}

#: How files and pages refer to a licence by its name.
PHRASES = (
    "{}", "SPDX-License-Identifier: {}", "License: {}", "It is distributed under the terms of the {}.", "The code is covered by the {}.",
    "You may use it under the {}; see the file LICENSE.", "The source is made available under {}.", "This package is under the {}",
)

#: Sentences with words of licences in another sense.
OTHER_SENSES = (
    "She got her driving licence last year.", "The restaurant lost its licence to sell alcohol.", "Fishing without a licence is fined.",
    "They asked for permission to enter the building.", "The general public is invited to the opening.", "A public library is free for all.",
    "The court heard a case about copyright.", "Poetic license explains the odd dates.", "The version of the story that he told was free of detail.",
    "The work is in the common room.", "Students of MIT won the prize.", "The Apache people live in the south-west.", "Er kommt mit dem Zug.",
    "Creative people have few things in common.", "The software was slow and the files were lost.", "Terms of use changed in the new version.",
    "The licence plate was stolen.", "He is a licensed plumber.", "The film was released in May.", "The wildebeest, or gnu, lives in herds.",
)
