"""DataFrame-to-DataFrame steps.

* ``records``  -- decode, split and parse messages; type booking rows; flag rejected rows.
* ``latest``   -- last-write-wins tables (per hotel, per hotel-day) and per-key message aggregates.
* ``stays``    -- stay length and class, weather on the check-in day, marked stays.
* ``report``   -- per-hotel stay counts, the most popular class, the report and its ranking.
* ``intervals`` -- stays as date intervals: split bookings joined, guests in house per night.
* ``climate`` -- the weather over whole stays, and estimates for days without a reading.
* ``quality``  -- quarantine rows and reasons, duplicates, date forms, audits and estimates.
* ``history``  -- every version of every hotel and the attributes that changed.
"""
