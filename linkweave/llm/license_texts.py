"""Texts by which licenses are recognised: notices, standard file headers, and whole licenses.

The whole texts are the files of the folder ``licenses``, named by license.
"""

from importlib.resources import files

NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3"],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}


def _gnu_header(work: str, name: str, version: str) -> str:
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
            f"option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT "
            "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
            f"See the GNU {name} for more details.")


HEADERS = {
    "GPL-2.0": [_gnu_header("program", "General Public License", "2")],
    "GPL-3.0": [_gnu_header("program", "General Public License", "3")],
    "LGPL-2.0": [_gnu_header("library", "Library General Public License", "2")],
    "LGPL-2.1": [_gnu_header("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0": [_gnu_header(work, "Lesser General Public License", "3") for work in ("program", "library")],
    "AGPL-3.0": [_gnu_header("program", "Affero General Public License", "3")],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
}

WHOLE = {f.name.removesuffix(".txt"): [f.read_text("utf-8")]
         for f in sorted(files("linkweave.llm").joinpath("licenses").iterdir(), key=lambda f: f.name)}

TEMPLATES = {name: NOTICES.get(name, []) + HEADERS.get(name, []) + WHOLE.get(name, [])
             for name in [*NOTICES, *sorted({*HEADERS, *WHOLE} - {*NOTICES})]}
