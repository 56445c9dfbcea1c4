"""Short notices by which texts declare their licence, by label."""

#: Phrases whose every place is counted.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

_GPL = "this program is free software you can redistribute it and or modify it under the terms of the gnu {}general public license as published by the free software foundation either version {} of the license"
_CC = "licensed under a creative commons attribution {}4 0 international license"

#: Further notices; parts of them also count, in the order of the notice.
NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
        " to deal in the software without restriction"
    ],
    "apache-2": ["licensed under the apache license version 2 0 you may not use this file except in compliance with the license"],
    "gpl-2": ["licensed under the gnu general public license version 2", _GPL.format("", "2")],
    "gpl-3": ["licensed under the gnu general public license version 3", _GPL.format("", "3")],
    "lgpl-2": ["licensed under the gnu library general public license version 2", _GPL.format("library ", "2")],
    "lgpl-2.1": ["licensed under the gnu lesser general public license version 2 1", _GPL.format("lesser ", "2 1")],
    "lgpl-3": ["licensed under the gnu lesser general public license version 3", _GPL.format("lesser ", "3")],
    "agpl-3": ["licensed under the gnu affero general public license version 3", _GPL.format("affero ", "3")],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "cc-by-nc": [_CC.format("noncommercial ")],
    "cc-by-nc-sa": [_CC.format("noncommercial sharealike ")],
    "cc-by-nc-nd": [_CC.format("noncommercial noderivatives ")],
    "cc-by-sa": [_CC.format("sharealike ")],
    "cc-by-nd": [_CC.format("noderivatives ")],
    "cc-by": [_CC.format("")],
}

#: Words that tell a label's notices from those of its neighbours, as patterns. A
#: notice counts only where it holds all of them, each without other words inside.
DECIDING = {
    "apache-2": ["apache( software)? license", "(version |v ?)?2"],
    "gpl-2": ["gnu general public license", "(version |v ?)2"],
    "gpl-3": ["gnu general public license", "(version |v ?)3"],
    "lgpl-2": ["gnu (library|lesser) general public license", "(version |v ?)2(?! 1 )"],
    "lgpl-2.1": ["gnu (library|lesser) general public license", "(version |v ?)2 1"],
    "lgpl-3": ["gnu lesser general public license", "(version |v ?)3"],
    "agpl-3": ["gnu affero general public license", "(version |v ?)3"],
    "mpl-2": ["mozilla public license", "(version |v ?)?2"],
    "cc-by-nc": ["attribution non ?commercial(?! (share|no ?deriv))"],
    "cc-by-nc-sa": ["attribution non ?commercial share ?alike"],
    "cc-by-nc-nd": ["attribution non ?commercial no ?deriv(ative)?s?( works)?"],
    "cc-by-sa": ["attribution share ?alike"],
    "cc-by-nd": ["attribution no ?deriv(ative)?s?( works)?"],
    "cc-by": ["attribution(?! (non ?commercial|share ?alike|no ?deriv))"],
}
