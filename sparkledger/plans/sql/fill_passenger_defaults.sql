SELECT passenger_id, coalesce(name, 'NA') AS name, coalesce(sex, 'NA') AS sex, age, coalesce(ticket, 'NA') AS ticket,
       coalesce(cabin, 'NA') AS cabin, coalesce(embarked, 'NA') AS embarked FROM passenger_manifest
