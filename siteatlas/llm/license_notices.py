"""Licence notices that the licence scan learns from and compares with.

``TEMPLATES`` holds the usual one-paragraph notices of each licence family;
``OTHER`` holds invented paragraphs that use the same words without granting a
licence, and ordinary prose.
"""

TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file for details.",
        "This project is available under the terms of the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the simplified BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "creative commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Published under the Creative Commons Attribution License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "public domain": (
        "This work is released into the public domain.",
        "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "Copyright 2020. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without written permission.",
        "Confidential and proprietary. Unauthorized copying of this file is strictly prohibited.",
    ),
}

OTHER = (
    "Her driving license was renewed last week at the town hall.",
    "The council issued twelve business licenses in May, version two of the form.",
    "The bar lost its liquor license after the hearing.",
    "He studied the general public and wrote a work about free time.",
    "The software was released in spring and the library was closed.",
    "Students at MIT built the first model in a garage.",
    "An apache helicopter landed near the river.",
    "The terms of the contract were agreed under pressure.",
    "Permission to enter was granted at noon.",
    "The foundation published a report on free school meals.",
    "The common people gave the creative director a standing ovation.",
    "Copyright law is taught in the third year.",
    "See the file for details of the journey.",
    "She wrote the second version of the story by hand.",
    "The public library is open to any person without charge.",
    "A licensed electrician must sign the form.",
    "This program is on television at eight.",
    "The conditions were met and the bridge was opened.",
    "All the rights were sold to a film company.",
    "The park is in the public domain of the village and dogs may run there.",
    "The rain stopped and the children went out to play.",
    "Das Wetter war schön und die Kinder spielten im Garten.",
    "La maison est grande et le jardin est plein de fleurs.",
    "El perro duerme en la casa y los niños leen un libro.",
    "The ship carried grain, timber and wool along the coast.",
    "Prices rose by four percent in the first half of the year.",
    "A recipe for bread needs flour, water, salt and time.",
    "The two teams met in the final and the match ended in a draw.",
    "The work is done under the roof and the version on display is a copy.",
    "You may not use this door; use the side entrance.",
)
