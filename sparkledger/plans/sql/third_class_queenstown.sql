SELECT passenger_id, name, pclass, embarked FROM passenger_manifest WHERE pclass = 3 AND embarked = 'Q'
