SELECT passenger_id, age, embarked FROM passenger_manifest WHERE age IS NOT NULL AND embarked IS NOT NULL
