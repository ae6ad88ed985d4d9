"""The words of licence texts and of the notices that name them, clause by clause.

Files keep some clauses of a licence, cut others and fill in names, so each clause stands
alone. Clauses that several licences share, such as most disclaimers, are left out.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """The usual words of a clause and the phrase of it that may not be missing."""

    label: str
    key: str
    text: str


NOTICES = (
    Notice("agpl", "gnu affero general public license",
           "under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("apache", "in compliance with the license",
           "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("apache", "software distributed under the license is distributed on an as is basis",
           "unless required by applicable law or agreed to in writing software distributed under the license is "
           "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    Notice("apache", "each contributor hereby grants to you a perpetual worldwide",
           "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual "
           "worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative "
           "works of publicly display publicly perform sublicense and distribute the work and such derivative works in "
           "source or object form"),
    Notice("boost", "boost software license", "distributed under the boost software license version 1 0"),
    Notice("boost", "the software and accompanying documentation covered by this license",
           "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
           "and accompanying documentation covered by this license the software to use reproduce display distribute "
           "execute and transmit the software"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met"),
    Notice("bsd", "redistributions of source code must retain",
           "redistributions of source code must retain the above copyright notice this list of conditions and the "
           "following disclaimer"),
    Notice("bsd", "redistributions in binary form must reproduce",
           "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
           "following disclaimer in the documentation and or other materials provided with the distribution"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc-by", "creative commons attribution",
           "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("gpl", "gnu general public license",
           "this work is licensed under the gnu general public license version 3"),
    Notice("gpl", "free software foundation",
           "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
           "the free software foundation"),
    Notice("isc", "permission to use copy modify and or distribute this software",
           "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted"),
    Notice("isc", "the above copyright notice and this permission notice appear in all copies",
           "provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("lgpl", "gnu lesser general public license",
           "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files"),
    Notice("mit", "to deal in the software without restriction",
           "to deal in the software without restriction including without limitation the rights to use copy modify merge "
           "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software "
           "is furnished to do so subject to the following conditions"),
    Notice("mit", "this permission notice shall be included in all copies",
           "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
           "of the software"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "released into the public domain",
           "this is free and unencumbered software released into the public domain"),
    Notice("unlicense", "anyone is free to copy modify publish",
           "anyone is free to copy modify publish use compile sell or distribute this software either in source code form "
           "or as a compiled binary for any purpose commercial or non commercial and by any means"),
    Notice("zlib", "the origin of this software must not be misrepresented",
           "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    Notice("zlib", "altered source versions must be plainly marked as such",
           "altered source versions must be plainly marked as such and must not be misrepresented as being the original "
           "software"),
)
