"""Licence texts and notices that the licence scan knows, in their published wording."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""

#: (SPDX identifier, text)
LICENSE_TEXTS = (
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n\n" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT_GRANT),
    ("ISC", _ISC_GRANT.format(condition=", provided that the above\ncopyright notice and this permission notice appear in all copies")),
    ("ISC", "ISC License\n\n" + _ISC_GRANT.format(condition=", provided that the above\ncopyright notice and this permission notice appear in all copies")),
    ("0BSD", _ISC_GRANT.format(condition="")),
    ("BSD-2-Clause", _BSD.format(third="")),
    ("BSD-2-Clause", "BSD 2-Clause License\n\n" + _BSD.format(third="")),
    ("BSD-3-Clause", _BSD.format(third=_NO_ENDORSEMENT)),
    ("BSD-3-Clause", "BSD 3-Clause License\n\n" + _BSD.format(third=_NO_ENDORSEMENT)),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)

#: (SPDX identifier, digest of the published whole text in canonical form), as license_scan.text_digests gives them
#: (SPDX identifier, digest of the published whole text in canonical form), as license_scan.text_digests gives them
LICENSE_DIGESTS = (
    ("Apache-2.0", "109a80cc0a84f4a18f3fb96a97524bbfce51abb119fe9a1b887b19faf9c02eab"),
    ("Artistic-1.0-Perl", "f273930184a9b8de03336e9ae5d74bef291165524044f55455ee5117f494811a"),
    ("BSD-3-Clause", "985a496efc493c76816045e1503711f59bf10b312093f8661362627407495f60"),
    ("CC0-1.0", "9218ed9f9884b115031567ebfd279d38f0534ce282df6de2f127098136124922"),
    ("GFDL-1.2-only", "7e5068387b499731d6aa00ac486970505a9cc3db1e448c06fdc139deab212566"),
    ("GFDL-1.3-only", "377f4ce0696b8381987aff078af3147c47dd2bfd518f9e8364c71ae430f14378"),
    ("GPL-1.0-only", "b2c05f6657fc4a70f4ced990511efeee3aa5419d67ffd4fe6b6aa8eda658f42e"),
    ("GPL-2.0-only", "37850956f9fb82d986f9a7a4def30eceaca47cc2967c90299f043fed18fc965f"),
    ("GPL-3.0-only", "ded7f26986d3d51ed2294087853ea1c679a2da880be11046249f8bf8a0f109df"),
    ("LGPL-2.0-only", "4443d480fba8e11f51aa52154ef31fc3142dfcdb2dcae51142060e5bc95ed894"),
    ("LGPL-2.1-only", "c8ec33ff9f4e3d07167910ca6f830592b7f3b0b90bca1538b12d28242a5b5fba"),
    ("LGPL-3.0-only", "12e6ff7f27e0165356edac322baf4f4d2890ebe909b411365d88a8911b18aae2"),
    ("MPL-1.1", "608b2a04dd6ad1f37850fc554901c3678fe530f8f0a41ea039634c75861be2c9"),
    ("MPL-2.0", "9e01346ea2ca29818e166c6581e671878a3fe03528cc205f9fb78b30411ead2c"),
)
