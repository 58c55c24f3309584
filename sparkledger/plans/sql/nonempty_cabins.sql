SELECT passenger_id, cabin FROM passenger_manifest WHERE cabin IS NOT NULL AND cabin <> ''
