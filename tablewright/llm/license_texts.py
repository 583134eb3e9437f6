"""License names and standard notice texts used by the license scanner."""

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

EXTRA_LICENSE_NAMES = {
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "bsd license": "bsd",
    "cc by 4.0": "cc-by",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
}

LICENSE_NOTICES = {
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer.",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version.",
    "isc-notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
    "the MPL was not distributed with this file, You can obtain one at",
    "unlicense-notice": "This is free and unencumbered software released into the public domain.",
}
