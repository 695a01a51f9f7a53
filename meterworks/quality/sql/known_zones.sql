SELECT unnest(['Val-Nord', 'Centre-Ville', 'Plateau-Est', 'Rives-Sud', 'Zone-Industrielle', 'Coteaux-Ouest',
               'Bourg-Ancien', 'Parc-Tertiaire']) AS zone_name
