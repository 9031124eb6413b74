"""Licence notices by SPDX identifier: one-line statements, standard file
headers, and licence texts or their opening paragraphs.

Copyright lines, names, addresses and the numbers of conditions are left out,
as they differ.  A licence may have several notices.
"""

WARRANTY_GPL = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
    " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)


def gnu_header(name: str, version: str, later: bool) -> str:
    """The header that the GNU licences ask for in each file."""
    which = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version} of the License"
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        f" as published by the Free Software Foundation, {which}. {WARRANTY_GPL} See the GNU {name} for more details."
    )


def gnu_title(name: str, version: str, date: str) -> str:
    """How the text of a GNU licence begins."""
    year = date.split()[-1]
    return (
        f"GNU {name} Version {version}, {date} Copyright (C) {year} Free Software Foundation, Inc. Everyone is permitted"
        " to copy and distribute verbatim copies of this license document, but changing it is not allowed."
    )


BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
BSD_END = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED"
    " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A"
    " PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY"
    " DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER"
    " CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
    " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See LICENSE in the project root for license information."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MIT",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
     " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
     " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
     " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
     " conditions: The above copyright notice and this permission notice shall be included in all copies or"
     " substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS"
     " OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"
     " AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR"
     " OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION"
     " WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
     " granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE"
     " IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED"
     " WARRANTIES OF MERCHANTABILITY AND FITNESS."),
    ("BSD-2-Clause", BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_NAMES + BSD_END),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
     " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
     " required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
     " \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the"
     " specific language governing permissions and limitations under the License."),
    ("Apache-2.0",
     "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,"
     " REPRODUCTION, AND DISTRIBUTION 1. Definitions."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
     " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", gnu_title("GENERAL PUBLIC LICENSE", "2", "June 1991").replace("(C) 1991", "(C) 1989, 1991")),
    ("GPL-2.0", gnu_header("General Public License", "2", later=False)),
    ("GPL-2.0-or-later", gnu_header("General Public License", "2", later=True)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", gnu_title("GENERAL PUBLIC LICENSE", "3", "29 June 2007")),
    ("GPL-3.0", gnu_header("General Public License", "3", later=False)),
    ("GPL-3.0-or-later", gnu_header("General Public License", "3", later=True)),
    ("LGPL-2.1", gnu_title("LESSER GENERAL PUBLIC LICENSE", "2.1", "February 1999").replace("(C) 1999", "(C) 1991, 1999")),
    ("LGPL-2.1-or-later", gnu_header("Lesser General Public License", "2.1", later=True)),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", gnu_title("LESSER GENERAL PUBLIC LICENSE", "3", "29 June 2007")),
    ("LGPL-3.0-or-later", gnu_header("Lesser General Public License", "3", later=True)),
    ("AGPL-3.0", gnu_title("AFFERO GENERAL PUBLIC LICENSE", "3", "19 November 2007")),
    ("AGPL-3.0-or-later", gnu_header("Affero General Public License", "3", later=True)),
    ("Unlicense",
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
     " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any"
     " purpose, commercial or non-commercial, and by any means."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
