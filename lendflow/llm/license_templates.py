"""Default templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Bracketed [key phrases] must match word for word."""

    label: str
    wording: str


# Name-only templates for four license families.
LICENSE_NAMES = (
    LicenseTemplate("gpl", "[GNU General Public License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("mit", "[MIT License]"),
)

# Standard notices and opening grant clauses of common public licenses.
LICENSE_NOTICES = (
    LicenseTemplate("agpl", "under the [GNU Affero General Public License]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "[permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-4.0", "[CC BY 4.0]"),
    LicenseTemplate("cc-by-4.0", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl", "under the terms of the [Eclipse Public License]"),
    LicenseTemplate("gpl-2.0", "under the [GNU General Public License], [version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-3.0", "under the [GNU General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate("lgpl", "under the [GNU Lesser General Public License]"),
    LicenseTemplate(
        "mit-grant",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction]",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
