"""Default phrases and notice templates for the license scan."""

# Maps license names to labels. A name matches anywhere in a document.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, text) pairs with the standard wording of notices that grant or reserve rights.
NOTICES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution License."),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("agpl", "GNU Affero General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
