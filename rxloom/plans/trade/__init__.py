"""Versioned distributor sales records, including re-sends, corrections and reverts.

``src_id`` identifies a record and ``history_id`` a version of it; higher ids are newer. Versions
are compared by a fingerprint of their 39 fields to minimize shuffling of the wide rows.
"""
