"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and the wording that identifies it.

    Without `essential`, the wording must match as an exact word sequence. With it, words may be deleted,
    inserted or substituted anywhere except in that phrase, which distinguishes it from similar licenses.
    """

    label: str
    wording: str
    essential: str | None = None


CORE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)


def _build_gnu_notices(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, ...]:
    return (
        LicenseTemplate(label, f"{name}, version {version}"),
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            f"Software Foundation, either version {version} of the License, or (at your option) any later version",
            f"{name} as published by the Free Software Foundation, either version {version}",
        ),
    )


# Names of common licenses, and the opening or distinguishing sentences of their standard notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        "to deal in the",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "under the Apache",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer",
        "source and binary forms",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "with or without fee",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License, v. 2",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "free and unencumbered",
    ),
    *_build_gnu_notices("gpl-2", "GNU General Public License", "2"),
    *_build_gnu_notices("gpl-3", "GNU General Public License", "3"),
    *_build_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_notices("lgpl-3", "GNU Lesser General Public License", "3"),
    *_build_gnu_notices("agpl-3", "GNU Affero General Public License", "3"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = CORE_PHRASES + NOTICES
